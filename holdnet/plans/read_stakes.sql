-- Valid stake rows: weight present, a number, not negative.
SELECT src, dst, weight FROM stakes WHERE weight IS NOT NULL AND NOT isnan(weight) AND weight >= 0

-- Relation rows with a membership code.
SELECT src, dst, rel FROM relations WHERE rel IN (100, 101, 102, 103)

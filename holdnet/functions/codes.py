"""Code books and the column expressions built on them.

Two numbering schemes exist.  The ownership scheme types vertices 100
(company), 101 (person), 102 (other) and 110 (not listed); edges carry a
weight, or 105 for a legal representative.  The group scheme types vertices
1 (company), 2 (person), 3 (other), 0 (unknown) and codes relations:
100 controlling investment, 104 minority investment, 101 legal
representative, 102 executive, 103 outside post.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vertex type codes of the ownership scheme.
COMPANY, PERSON, OTHER, UNLISTED = 100, 101, 102, 110
KIND_CODES = {"company": COMPANY, "person": PERSON, "other": OTHER}

# Relation codes of the group scheme.
CONTROL, LEGAL_REP, EXECUTIVE, OUTSIDE_POST, MINORITY = 100, 101, 102, 103, 104
KNOWN_RELATIONS = (100, 101, 102, 103, 104)
# Codes that carry group membership: control, legal representative, executive, outside post.
MEMBERSHIP_RELATIONS = (100, 101, 102, 103)
# Edge code for a legal representative in the ownership edge table.
OWNERSHIP_LEGAL_REP = 105

# Vertex type codes of the group scheme, by kind.
GROUP_TYPE_CODES = {"company": 1, "person": 2, "other": 3, "unknown": 0}

# Investor type codes (field 5 of the investment register) that mean a natural person.
PERSON_INVESTOR_TYPES = ("20", "21", "22", "30", "35", "36", "77")


def valid_weight(weight: Column) -> Column:
    """A usable share: present, a number, and not negative (above 1 is legal)."""
    return weight.isNotNull() & ~F.isnan(weight) & (weight >= 0)


def kind_from_codes(has_company: Column, has_person: Column, has_other: Column) -> Column:
    """Kind of a vertex from flags saying which type codes its listings carry."""
    return (
        F.when(has_company, F.lit("company"))
        .when(has_person, F.lit("person"))
        .when(has_other, F.lit("other"))
        .otherwise(F.lit("unknown"))
    )


def type_code_of_kind(kind: Column) -> Column:
    """Ownership type code of a kind; null for unknown."""
    return (
        F.when(kind == "company", F.lit(COMPANY))
        .when(kind == "person", F.lit(PERSON))
        .when(kind == "other", F.lit(OTHER))
        .cast("int")
    )


def group_type_code_of_kind(kind: Column) -> Column:
    """Group-report type code of a kind: company 1, person 2, other 3, unknown 0."""
    return (
        F.when(kind == "company", F.lit(1))
        .when(kind == "person", F.lit(2))
        .when(kind == "other", F.lit(3))
        .otherwise(F.lit(0))
        .cast("int")
    )

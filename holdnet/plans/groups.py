"""Enterprise-group rules: who belongs to a watched parent's group, and why.

For a parent ``p``, over relation rows with a code:

* subsidiaries: reachable from ``p`` along code-100 rows (src to dst), one or
  more steps;
* officers: sources of 101 or 102 rows into ``p`` or a subsidiary;
* ultimate controllers: reached from ``p`` by one or more code-100 rows taken
  upward (dst to src) that have no code-100 row into them.

The five rules then name members: R1 direct investments, R2 the control chain
and companies controlled by corporate controllers along it, R3 companies
controlled by ultimate controllers or officers, R4 outside posts of officers,
R5 companies controlled by persons sharing an address with a key person.  The
parent itself is never a member.  All parents advance together in one
multi-source search, so the cost does not grow with the number of parents
beyond the rows they reach.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdnet.functions.codes import CONTROL, EXECUTIVE, LEGAL_REP, MINORITY, OUTSIDE_POST
from holdnet.operators.reach import reach
from holdnet.operators.vertices import company_ids, person_ids
from holdnet.session import new_work_dir
from holdnet.sources.storage import RoundStore
from holdnet.sources.tables import coded_relations, read_table


@dataclass
class GroupContext:
    """Shared pieces of the group rules for one set of parents."""

    spark: SparkSession
    relations: DataFrame
    parents: DataFrame  # one column: parent_id
    nodes: DataFrame | None = None
    addresses: DataFrame | None = None
    work_dir: str | None = None

    def __post_init__(self):
        self.rel = coded_relations(self.relations)
        self.parents = self.parents.select("parent_id").distinct()
        self.work_dir = self.work_dir or new_work_dir(self.spark, "groups")

    def _code(self, *codes: int) -> DataFrame:
        return self.rel.where(F.col("rel").isin(*codes))

    @cached_property
    def control(self) -> DataFrame:
        return self._code(CONTROL).select("src", "dst").distinct()

    @cached_property
    def reached(self) -> DataFrame:
        """``(parent_id, way, id, depth)``: ids reached from each parent along code-100 rows
        (``way`` 'down', src to dst) and against them ('up'), both searches in the same rounds."""
        down = self.control.select(F.lit("down").alias("way"), "src", "dst")
        up = self.control.select(F.lit("up").alias("way"), F.col("dst").alias("src"), F.col("src").alias("dst"))
        roots = self.parents.select(F.col("parent_id").alias("root"), F.col("parent_id").alias("id"))
        both_ways = roots.withColumn("way", F.explode(F.array(F.lit("down"), F.lit("up"))))
        store = RoundStore(self.spark, f"{self.work_dir}/reach")
        found = reach(down.unionByName(up), both_ways, store, keys=("way",))
        return found.withColumnRenamed("root", "parent_id")

    @cached_property
    def reached_down(self) -> DataFrame:
        """``(parent_id, id, depth)`` along code-100 rows, the parent included if on a cycle."""
        return self.reached.where(F.col("way") == "down").select("parent_id", "id", "depth")

    @cached_property
    def subsidiaries(self) -> DataFrame:
        return self.reached_down.where(F.col("id") != F.col("parent_id")).select(
            "parent_id", F.col("id").alias("member_id"), "depth"
        )

    @cached_property
    def group_companies(self) -> DataFrame:
        """``p`` and every vertex reached from it: the companies whose officers count."""
        own = self.parents.select("parent_id", F.col("parent_id").alias("company_id"))
        return own.unionByName(self.reached_down.select("parent_id", F.col("id").alias("company_id"))).distinct()

    @cached_property
    def officer_roles(self) -> DataFrame:
        """``(parent_id, officer_id, company_id, rel)`` for 101/102 rows into the group."""
        rows = self._code(LEGAL_REP, EXECUTIVE).select(
            F.col("src").alias("officer_id"), F.col("dst").alias("company_id"), "rel"
        )
        return rows.join(self.group_companies, "company_id").distinct()

    @cached_property
    def officers(self) -> DataFrame:
        return self.officer_roles.select("parent_id", F.col("officer_id").alias("person_id")).distinct()

    @cached_property
    def ultimate_controllers(self) -> DataFrame:
        reached_up = self.reached.where(F.col("way") == "up")
        controlled = self.control.select(F.col("dst").alias("id")).distinct()
        return (
            reached_up.join(controlled, "id", "left_anti")
            .where(F.col("id") != F.col("parent_id"))
            .select("parent_id", F.col("id").alias("controller_id"))
            .distinct()
        )

    def _controlled_by(self, holders: DataFrame) -> DataFrame:
        """Members: dsts of code-100 rows from ``holders`` (``parent_id``, ``person_id``)."""
        c = self.control.select(F.col("src").alias("person_id"), F.col("dst").alias("member_id"))
        return self._members(holders.join(c, "person_id").select("parent_id", "member_id"))

    @staticmethod
    def _members(df: DataFrame) -> DataFrame:
        return df.where(F.col("member_id") != F.col("parent_id")).select("parent_id", "member_id").distinct()

    # The five rules.

    def by_investment(self) -> DataFrame:
        inv = self._code(CONTROL, MINORITY).select(F.col("src").alias("parent_id"), F.col("dst").alias("member_id"))
        return self._members(inv.join(self.parents, "parent_id", "left_semi"))

    def by_control(self) -> DataFrame:
        subs = self.reached_down.select("parent_id", F.col("id").alias("sub_id"))
        into_subs = self.control.select(F.col("src").alias("holder_id"), F.col("dst").alias("sub_id"))
        holders = (
            subs.join(into_subs, "sub_id")
            .select("parent_id", "holder_id")
            .join(company_ids(self.nodes).select(F.col("id").alias("holder_id")), "holder_id", "left_semi")
            .distinct()
        )
        via = holders.withColumnRenamed("holder_id", "person_id")
        return self._members(
            self.subsidiaries.select("parent_id", "member_id").unionByName(self._controlled_by(via))
        )

    def by_personal_control(self) -> DataFrame:
        keys = self.ultimate_controllers.select("parent_id", F.col("controller_id").alias("person_id"))
        return self._controlled_by(keys.unionByName(self.officers).distinct())

    def by_post(self) -> DataFrame:
        posts = self._code(OUTSIDE_POST).select(F.col("src").alias("person_id"), F.col("dst").alias("member_id"))
        return self._members(self.officers.join(posts, "person_id"))

    def by_address(self) -> DataFrame:
        """Rule 5.  A crowded address is never paired person by person: per (parent,
        address) only the smallest and largest key person are kept, which is enough to
        tell whether a resident has a key person other than itself there.  Residents who
        control nothing can bring no company in and are left out first."""
        keys = self.ultimate_controllers.select("parent_id", F.col("controller_id").alias("person_id")).unionByName(
            self.officers
        )
        addr = self.addresses.select("person_id", "address_id").distinct()
        key_addr = (
            keys.distinct()
            .join(addr, "person_id")
            .groupBy("parent_id", "address_id")
            .agg(F.min("person_id").alias("lo"), F.max("person_id").alias("hi"))
        )
        residents = addr.join(self.control.select(F.col("src").alias("person_id")), "person_id", "left_semi")
        persons = residents.join(person_ids(self.nodes).select(F.col("id").alias("person_id")), "person_id", "left_semi")
        sharers = (
            key_addr.join(persons, "address_id")
            .where((F.col("person_id") != F.col("lo")) | (F.col("person_id") != F.col("hi")))
            .select("parent_id", "person_id")
            .distinct()
        )
        return self._controlled_by(sharers)

    def all_rules(self) -> DataFrame:
        tagged = [
            self.by_investment().withColumn("rule", F.lit("R1")),
            self.by_control().withColumn("rule", F.lit("R2")),
            self.by_personal_control().withColumn("rule", F.lit("R3")),
            self.by_post().withColumn("rule", F.lit("R4")),
            self.by_address().withColumn("rule", F.lit("R5")),
        ]
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        return union.groupBy("parent_id", "member_id").agg(
            F.array_sort(F.collect_set("rule")).alias("rules")
        ).select("parent_id", "member_id", "rules", F.size("rules").cast("int").alias("n_rules"))

    def officer_table(self) -> DataFrame:
        return self.officer_roles.groupBy("parent_id", "officer_id").agg(
            F.array_sort(F.collect_set("rel")).alias("roles"),
            F.count_distinct("company_id").alias("n_companies"),
        )


def group_context(spark: SparkSession, data_dir: str) -> GroupContext:
    parents = read_table(spark, data_dir, "group_parents").where(F.col("parent_id").isNotNull())
    return GroupContext(
        spark,
        read_table(spark, data_dir, "relations"),
        parents.select("parent_id"),
        nodes=read_table(spark, data_dir, "nodes"),
        addresses=read_table(spark, data_dir, "person_addresses"),
    )


def members_by_investment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).by_investment()


def members_by_control_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).by_control()


def members_by_personal_control_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).by_personal_control()


def members_by_post_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).by_post()


def members_by_address_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).by_address()


def group_members_all_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).all_rules()


def subsidiaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).subsidiaries


def ultimate_controllers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).ultimate_controllers


def group_officers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_context(spark, data_dir).officer_table()


def crowded_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses shared by at least two distinct persons, with how many."""
    return (
        addresses.groupBy("address_id")
        .agg(F.count_distinct("person_id").alias("n_persons"))
        .where(F.col("n_persons") >= 2)
    )


def crowded_addresses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return crowded_addresses(read_table(spark, data_dir, "person_addresses"))

"""Matching fact positions against aggregate signatures, and summing them.

Plan for all aggregates at once (one scan of the facts):

1. ``signature_table``: one aggregation per aggregate gives its status and, for
   each dimension, the distinct values of its mapped boxes.
2. ``fact_cells``: positions are grouped by the compared dimensions (plus any
   breakdown key) before anything is joined.  Partial aggregation runs in each
   scan task, so a hot box code is collapsed where it is read and the shuffle
   carries one row per distinct cell, not one per position.
3. ``match_signatures``: each signature is exploded on the profile's anchor
   dimensions and equi-joined to the cells; the other dimensions are tested with
   ``array_contains``.  There is no nested-loop or cartesian join, and a cell
   meets a signature at most once because anchor values are distinct.
4. Sums per aggregate are joined back to the status table, so every current
   equation keeps exactly one row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxtally.functions import text as T
from boxtally.operators.equations import bank_scopes
from boxtally.operators.resolution import EVALUATED, evaluable
from boxtally.profiles import FULL, TEMPLATE, Profile

AMOUNT = "sum_numeric_position"
VALUE_TYPE = "decimal(28,2)"
# Positions of one cell that a task pairs with the cell's aggregates.
PART_ROWS = 10_000
# Positions of a task among which those of one cell are put into one list.
LISTED_ROWS = 100_000
# Positions that are tested together.  Spark holds all matches of a tested row in memory before it passes them on.
TESTED_ROWS = 10


def dimension_value(column: str, profile: Profile) -> Column:
    return T.strip_label(column) if profile.strip_labels else F.col(column)


def signature_table(current: DataFrame, mapping: DataFrame, profile: Profile,
                    bank_groups: DataFrame | None = None) -> DataFrame:
    """Status and merged signature of every current equation in one aggregation.

    Columns: aggregate_name, n_terms, n_mapped, missing, status, one sorted
    array per profile dimension, and (for scoped profiles) scope and members.
    A group holds one equation's distinct codes times their distinct mapping rows.
    """
    ev = evaluable(current)
    codes = ev.select(
        "aggregate_name", "text_status", F.explode_outer(F.array_distinct("codes")).alias("boxc")
    )
    dims = [d for d in profile.dimensions if d != "boxc"]
    # Copies of a mapping row change no set, so they are dropped (pre-aggregated
    # per task) before the join; many copies of one box cannot swell a group.
    boxes = mapping.select("boxc", *[dimension_value(d, profile).alias(d) for d in dims]).distinct().withColumn(
        "_mapped", F.lit(True)
    )
    joined = codes.join(boxes, "boxc", "left")
    mapped = F.col("_mapped").isNotNull()
    sets = {d: F.array_sort(F.collect_set(d)) for d in dims}
    if "boxc" in profile.dimensions:
        sets["boxc"] = F.array_sort(F.collect_set(F.when(mapped, F.col("boxc"))))
    per = joined.groupBy("aggregate_name").agg(
        F.max("text_status").alias("text_status"),
        F.size(F.collect_set("boxc")).cast("bigint").alias("n_terms"),
        F.size(F.collect_set(F.when(mapped, F.col("boxc")))).cast("bigint").alias("n_mapped"),
        F.array_sort(F.collect_set(F.when(~mapped, F.col("boxc")))).alias("missing"),
        *[sets[d].alias(d) for d in profile.dimensions],
    )
    status = (
        F.when(F.col("text_status").isNotNull(), F.col("text_status"))
        .when(F.col("n_mapped") == 0, "unmapped")
        .when(F.col("n_mapped") < F.col("n_terms"), "partial")
        .otherwise("ok")
    )
    table = per.select(
        "aggregate_name", "n_terms", "n_mapped", "missing", status.alias("status"),
        *profile.dimensions,
    )
    if profile.bank_scope:
        if bank_groups is None:
            raise ValueError(f"profile {profile.name} needs the bank_groups table")
        table = table.join(bank_scopes(current, bank_groups), "aggregate_name", "left")
    return table


def evaluated(table: DataFrame) -> DataFrame:
    """Rows of a signature table whose status lets them be evaluated."""
    return table.where(F.col("status").isin(*EVALUATED))


def admitting_scopes(bank_groups: DataFrame) -> DataFrame:
    """(bank_group, scopes): the bank-group scopes that admit each member.

    Built from the fixed membership list, so it is a handful of rows.
    """
    return bank_groups.groupBy(F.col("member").alias("bank_group")).agg(
        F.array_sort(F.collect_set("group_name")).alias("_scopes")
    )


def with_scopes(facts: DataFrame, bank_groups: DataFrame) -> DataFrame:
    """Adds ``_scopes`` to each fact: the scopes admitting its bank group ([] if none)."""
    joined = facts.join(F.broadcast(admitting_scopes(bank_groups)), "bank_group", "left")
    return joined.withColumn("_scopes", F.coalesce("_scopes", F.array().cast("array<string>")))


def fact_cells(positions: DataFrame, profile: Profile, keys: tuple[str, ...] = (),
               bank_groups: DataFrame | None = None) -> DataFrame:
    """Positions summed per distinct combination of compared dimensions and keys.

    For scoped profiles a cell keeps only the scopes admitting its bank group,
    not the bank group itself, so bank groups with the same admissions share
    a cell.  Labels are stripped from cells, not from positions.
    """
    keys = tuple(k for k in keys if k not in profile.dimensions)
    if profile.bank_scope:
        positions = with_scopes(positions, bank_groups)
        keys += ("_scopes",)
    cells = positions.groupBy(*profile.dimensions, *keys).agg(
        F.sum(AMOUNT).alias("amount"), F.count(F.lit(1)).alias("n_rows")
    )
    return coarser_cells(cells, profile, keys) if profile.strip_labels else cells


def coarser_cells(cells: DataFrame, profile: Profile, keys: tuple[str, ...]) -> DataFrame:
    """Cells summed again per combination of the values that the profile compares, and keys."""
    return cells.withColumns({d: dimension_value(d, profile) for d in profile.dimensions}).groupBy(
        *profile.dimensions, *keys).agg(F.sum("amount").alias("amount"), F.sum("n_rows").alias("n_rows"))


def cell_key(columns: tuple[str, ...]) -> Column:
    """A short key for a combination of texts, NULLs included: the 128-bit hash of the texts led by their lengths.

    Joins and groups by it don't carry the long labels along with every position.
    """
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.md5(F.concat(*parts))


def match_signatures(facts: DataFrame, signature_rows: DataFrame, profile: Profile) -> DataFrame:
    """Pairs (aggregate_name, fact row) where the fact lies inside the signature.

    ``facts`` are cells or raw positions carrying the profile's dimensions (and
    ``_scopes`` for scoped profiles); they are returned with their own values.
    NULL never matches and an empty set matches nothing.
    """
    compared = facts.select(*facts.columns, *[dimension_value(d, profile).alias(f"_m_{d}") for d in profile.dimensions])
    return match_compared(compared, anchored(signature_rows, profile), profile, facts.columns)


def anchored(signature_rows: DataFrame, profile: Profile) -> DataFrame:
    """Signatures once per combination of their anchor values, which are in ``_a_`` columns."""
    extra = ["scope"] if profile.bank_scope else []
    s = signature_rows.select(
        "aggregate_name", *[F.col(d).alias(f"_s_{d}") for d in profile.dimensions], *extra
    )
    for a in profile.anchors:
        s = s.withColumn(f"_a_{a}", F.explode(f"_s_{a}"))
    return s


def match_compared(facts: DataFrame, signatures: DataFrame, profile: Profile, columns: list[str],
                   deal: str | None = None) -> DataFrame:
    """Pairs of facts, whose compared values are in ``_m_`` columns, and anchored signatures; ``deal`` must be equal too."""
    # An exploded signature is many times its size in a file, by which Spark would judge
    # it small enough to collect it on the driver and copy it to every executor.
    f, s = facts.alias("f"), signatures.hint("merge").alias("s")
    keys = [F.col(f"f._m_{a}") == F.col(f"s._a_{a}") for a in profile.anchors]
    if deal:
        keys.append(F.col(f"f.{deal}") == F.col(f"s.{deal}"))
    residual = [
        F.array_contains(F.col(f"s._s_{d}"), F.col(f"f._m_{d}"))
        for d in profile.dimensions if d not in profile.anchors
    ]
    if profile.bank_scope:
        residual.append(
            F.col("s.scope").isNull() | F.array_contains(F.col("f._scopes"), F.col("s.scope"))
        )
    joined = f.join(s, reduce(and_, keys + residual), "inner")
    return joined.select(F.col("s.aggregate_name").alias("aggregate_name"), *[F.col(f"f.`{c}`") for c in columns])


def matched_cells(current: DataFrame, mapping: DataFrame, positions: DataFrame, profile: Profile,
                  bank_groups: DataFrame | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    table = signature_table(current, mapping, profile, bank_groups)
    return match_signatures(fact_cells(positions, profile, keys, bank_groups), evaluated(table), profile)


def aggregate_values(current: DataFrame, mapping: DataFrame, positions: DataFrame, profile: Profile,
                     bank_groups: DataFrame | None = None, with_counts: bool = False) -> DataFrame:
    """Value and status of every current equation under a profile.

    value is the sum of non-null amounts over matching positions, repeats
    counted; NULL when nothing matches or the status is not ok/partial.
    """
    table = signature_table(current, mapping, profile, bank_groups)
    return aggregate_cell_values(table, fact_cells(positions, profile, bank_groups=bank_groups), profile, with_counts)


def aggregate_cell_values(table: DataFrame, cells: DataFrame, profile: Profile, with_counts: bool = False) -> DataFrame:
    """The values and statuses of a signature table's aggregates, from positions already summed into cells."""
    matched = match_signatures(cells, evaluated(table), profile)
    sums = matched.groupBy("aggregate_name").agg(
        F.sum("amount").alias("value"), F.sum("n_rows").alias("n_matched")
    )
    out = table.select("aggregate_name", "status").join(sums, "aggregate_name", "left")
    ok = F.col("status").isin(*EVALUATED)
    cols = [
        "aggregate_name",
        F.when(ok, F.col("value")).cast(VALUE_TYPE).alias("value"),
        "status",
    ]
    if with_counts:
        cols.append(F.coalesce("n_matched", F.lit(0)).cast("bigint").alias("n_matched"))
    return out.select(*cols)


def aggregate_matches(current: DataFrame, mapping: DataFrame, positions: DataFrame, profile: Profile,
                      bank_groups: DataFrame | None = None) -> DataFrame:
    """Every (evaluated aggregate, matching position row), repeats kept.

    Signatures are tested once per distinct cell (the compared dimensions, and
    the bank group for scoped profiles), not once per position; the positions
    then meet the matched (cell, aggregate) pairs by the cell's key.  The output
    has a row per match, most of them from a few cells with many positions and many
    aggregates, so the positions of such a cell are dealt out over several parts.
    Bare codes admit far more, so these matches are found without shuffling the pairs.
    """
    if profile.strip_labels:
        return broad_matches(current, mapping, positions, profile, bank_groups)
    table = signature_table(current, mapping, profile, bank_groups)
    compared = profile.dimensions + (("bank_group",) if profile.bank_scope else ())
    # Cells keep the positions' own values, so labels are stripped once per cell.
    cells = positions.groupBy(*compared).agg(F.count(F.lit(1)).alias("n_rows")).withColumns({
        "_cell": cell_key(compared), "_parts": F.ceil(F.col("n_rows") / PART_ROWS).cast("int")})
    # At most one row per PART_ROWS positions.
    large = cells.where("_parts > 1").select("_cell", "_parts")
    if profile.bank_scope:
        cells = with_scopes(cells, bank_groups)
    pairs = match_signatures(cells, evaluated(table), profile).select(
        "aggregate_name", "_cell", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    wanted = ["position_id", "loaded_at", "boxc", "bank_group", AMOUNT]
    part = F.pmod(F.xxhash64("position_id", "loaded_at"), F.coalesce("_parts", F.lit(1))).cast("int")
    rows = positions.select(*wanted, cell_key(compared).alias("_cell")).join(F.broadcast(large), "_cell", "left").select(
        *wanted, "_cell", part.alias("_part"))
    return rows.join(pairs, ["_cell", "_part"]).select("aggregate_name", *wanted)


def broad_matches(current: DataFrame, mapping: DataFrame, positions: DataFrame, profile: Profile,
                  bank_groups: DataFrame | None = None) -> DataFrame:
    """The same rows for signatures that admit many cells each.

    There are far more matches, and pairs of cells and aggregates, than positions, so
    neither is ever shuffled.  Positions are dealt out by their anchor values, and those of
    a common anchor over several tasks, each of which gets the anchor's signatures.  Within
    a task the positions of a cell form a list, which is tested once per signature.
    """
    table = signature_table(current, mapping, profile, bank_groups)
    tasks = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = ["position_id", "loaded_at", "boxc", "bank_group", AMOUNT]
    compared = [f"_m_{d}" for d in profile.dimensions]
    anchors = [f"_m_{a}" for a in profile.anchors]
    values = {f"_m_{a}": dimension_value(a, profile) for a in profile.anchors}

    counts = positions.groupBy(*profile.anchors).agg(F.count(F.lit(1)).alias("n")).withColumns(values).groupBy(
        *anchors).agg(F.sum("n").alias("n"))
    share = counts.agg(F.sum("n") / tasks).scalar()
    # Anchors with more than a task's share of the positions, so fewer than there are tasks.
    common = F.broadcast(counts.select(*anchors, F.ceil(F.col("n") / share).cast("int").alias("_deals")).where("_deals > 1"))

    deal = F.pmod(F.xxhash64("position_id", "loaded_at"), F.coalesce("_deals", F.lit(1))).cast("int")
    dealt = positions.withColumns(values).dropna(subset=anchors).join(common, anchors, "left").select(
        *anchors, deal.alias("_deal"), *dict.fromkeys([*profile.dimensions, *wanted])).repartition(tasks, *anchors, "_deal")
    # All groups below lie within a task; lists are kept short by starting new ones after so many rows.
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    task = [*anchors, "_deal", "_list"]
    keys = list(dict.fromkeys([*profile.dimensions, *(["bank_group"] if profile.bank_scope else [])]))
    cells = dealt.withColumn("_list", F.floor(within / LISTED_ROWS)).groupBy(*task, *keys).agg(
        F.collect_list(F.struct(*wanted)).alias("_rows"))
    # Labels are stripped once per cell, not per position.
    cells = cells.withColumns({c: dimension_value(d, profile) for c, d in zip(compared, profile.dimensions) if c not in anchors})
    if profile.bank_scope:
        cells = with_scopes(cells, bank_groups)
    if profile.strip_labels:
        cells = cells.groupBy(*task, *[c for c in compared if c not in anchors], *(["_scopes"] if profile.bank_scope else [])).agg(
            F.flatten(F.collect_list("_rows")).alias("_rows"))
    starts = F.sequence(F.lit(1), F.size("_rows"), F.lit(TESTED_ROWS))
    cells = cells.withColumn("_rows", F.explode(F.transform(starts, lambda i: F.slice("_rows", i, TESTED_ROWS))))
    signatures = anchored(evaluated(table), profile).join(
        common.select(*[F.col(f"_m_{a}").alias(f"_a_{a}") for a in profile.anchors], "_deals"),
        [f"_a_{a}" for a in profile.anchors], "left").withColumn(
        "_deal", F.explode(F.sequence(F.lit(0), F.coalesce("_deals", F.lit(1)) - 1)))
    return match_compared(cells, signatures, profile, ["_rows"], "_deal").select(
        "aggregate_name", F.explode("_rows").alias("_row")).select("aggregate_name", "_row.*")


def values_by_key(current: DataFrame, mapping: DataFrame, positions: DataFrame, key: str) -> DataFrame:
    """Full-profile value per (aggregate, key value) that has a matching position."""
    matched = matched_cells(current, mapping, positions, FULL, keys=(key,))
    return matched.groupBy("aggregate_name", key).agg(
        F.sum("amount").cast(VALUE_TYPE).alias("value"),
        F.sum("n_rows").cast("bigint").alias("n_positions"),
    )


def per_country_group(rows: DataFrame, country_groups: DataFrame, total: str) -> DataFrame:
    """Each row once per group of its country and once for ``total``, as ``group_name``."""
    members = country_groups.groupBy("country").agg(F.collect_set("group_name").alias("_groups"))
    groups = F.concat(F.array(F.lit(total)), F.coalesce("_groups", F.array().cast("array<string>")))
    return rows.join(members, "country", "left").withColumn("group_name", F.explode(groups)).drop("_groups")


def values_by_country_group(current: DataFrame, mapping: DataFrame, positions: DataFrame,
                            country_groups: DataFrame, group_names: list[str]) -> DataFrame:
    """Full-profile value per (evaluated aggregate, country group), plus 'Total'.

    A position whose country is in two groups counts in both, one without a
    known country only in the total.  ``group_names`` lists the groups to
    report, so every evaluated aggregate gets a row per group.
    """
    table = signature_table(current, mapping, FULL)
    matched = match_signatures(fact_cells(positions, FULL, keys=("country",)), evaluated(table), FULL)
    by_country = matched.groupBy("aggregate_name", "country").agg(F.sum("amount").alias("amount"))
    grouped = per_country_group(by_country, country_groups, "Total").groupBy("aggregate_name", "group_name").agg(
        F.sum("amount").alias("value")
    )
    names = sorted(set(group_names) | {"Total"})
    grid = evaluated(table).select(
        "aggregate_name", F.explode(F.array(*[F.lit(n) for n in names])).alias("group_name")
    )
    return grid.join(grouped, ["aggregate_name", "group_name"], "left").select(
        "aggregate_name", "group_name", F.col("value").cast(VALUE_TYPE).alias("value")
    )


def cross_product_overcount(current: DataFrame, mapping: DataFrame, positions: DataFrame,
                            bank_groups: DataFrame) -> DataFrame:
    """Positions booked to an aggregate's own boxes against both merged rules.

    The facts are summed into one set of cells.  What the full rule admits lies in
    the aggregate's own boxes, so one join on the box gives both of these sums.
    """
    ok = evaluated(signature_table(current, mapping, FULL))
    cells = fact_cells(with_scopes(positions, bank_groups), FULL, ("_scopes",))
    signatures = ok.select("aggregate_name", F.explode("boxc").alias("_box"),
                           *[F.col(d).alias(f"_s_{d}") for d in FULL.dimensions])
    inside = reduce(and_, [F.array_contains(f"_s_{d}", F.col(d)) for d in FULL.dimensions])
    own = cells.join(signatures, F.col("boxc") == F.col("_box")).groupBy("aggregate_name").agg(
        F.sum("amount").alias("box_value"), F.sum("n_rows").alias("n_box"),
        F.sum(F.when(inside, F.col("amount"))).alias("full_value"), F.sum(F.when(inside, F.col("n_rows"))).alias("n_full"))
    template_table = evaluated(signature_table(current, mapping, TEMPLATE, bank_groups))
    template = match_signatures(coarser_cells(cells, TEMPLATE, ("_scopes",)), template_table, TEMPLATE).groupBy(
        "aggregate_name").agg(F.sum("amount").alias("template_value"), F.sum("n_rows").alias("n_template"))
    out = ok.select("aggregate_name").join(own, "aggregate_name", "left").join(template, "aggregate_name", "left")
    return out.select(
        "aggregate_name",
        F.col("box_value").cast(VALUE_TYPE).alias("box_value"),
        F.col("full_value").cast(VALUE_TYPE).alias("full_value"),
        F.col("template_value").cast(VALUE_TYPE).alias("template_value"),
        F.coalesce("n_box", F.lit(0)).cast("bigint").alias("n_box"),
        F.coalesce("n_full", F.lit(0)).cast("bigint").alias("n_full"),
        F.coalesce("n_template", F.lit(0)).cast("bigint").alias("n_template"),
    )


def filter_by_signature(positions: DataFrame, signature_rows: DataFrame, profile: Profile = FULL,
                        bank_groups: DataFrame | None = None) -> DataFrame:
    """Positions inside the given signatures (one or many rows of a signature
    table), each tagged with its aggregate_name; the bank scope applies for
    scoped profiles."""
    facts = with_scopes(positions, bank_groups) if profile.bank_scope else positions
    return match_signatures(facts, signature_rows, profile)

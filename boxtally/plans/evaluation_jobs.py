"""Jobs that resolve equations and evaluate them against the facts.

Each takes (spark, base_dir); the tables are read from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.operators import box_mismatches as B
from boxtally.operators import cell_store as K
from boxtally.operators import complex_values as E
from boxtally.operators import coverage as C
from boxtally.operators import mapping_documents as X
from boxtally.operators import matching as M
from boxtally.operators import medium as D
from boxtally.operators import movements as V
from boxtally.operators import overlap as O
from boxtally.operators import resolution as R
from boxtally.operators import restatements as Rs
from boxtally.operators import script_audit as A
from boxtally.operators import signatures as S
from boxtally.operators import version_impact as I
from boxtally.operators import vintages as Y
from boxtally.operators.equations import current_equations
from boxtally.operators import registry as G
from boxtally.profiles import FULL, TEMPLATE
from boxtally.session import scratch_path, stored
from boxtally.sources.tables import read_table


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_equations(read_table(spark, base_dir, "equations"))


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def aggregate_values_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of every current equation, fourteen labelled dimensions compared."""
    return M.aggregate_values(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                              _t(spark, base_dir, "positions"), FULL)


def aggregate_values_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value under the template rule: nine bare dimensions and the bank scope."""
    return M.aggregate_values(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                              _t(spark, base_dir, "positions"), TEMPLATE, _t(spark, base_dir, "bank_groups"))


def aggregate_matches_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position behind every evaluated aggregate, full profile."""
    return M.aggregate_matches(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                               _t(spark, base_dir, "positions"), FULL)


def aggregate_matches_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position behind every evaluated aggregate, template profile."""
    return M.aggregate_matches(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                               _t(spark, base_dir, "positions"), TEMPLATE, _t(spark, base_dir, "bank_groups"))


def aggregate_signatures_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged fourteen-dimension signature of every evaluated equation."""
    table = M.signature_table(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), FULL)
    return M.evaluated(table).select("aggregate_name", *FULL.dimensions)


def aggregate_signatures_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bare-code template signature of every evaluated equation, with its scope."""
    return S.template_signatures(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                 _t(spark, base_dir, "bank_groups"))


def box_code_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current equation paired with the mapping rows of its distinct codes."""
    return R.resolve_box_codes(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def resolution_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes named, mapped and missing, and the status, per current equation."""
    return R.resolution_status(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def mapping_for_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping rows of the codes that current equations name."""
    return R.mapping_for_codes(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def box_dimension_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping rows nested under each current equation."""
    return R.box_dimension_listing(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def box_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach of every named code: aggregates using it and its mapping rows."""
    return R.box_usage(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def mapped_boxes_without_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named, mapped codes with no fact position booked to them."""
    return R.mapped_boxes_without_positions(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                            _t(spark, base_dir, "positions"))


def dimension_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct bare values per profiled dimension of each evaluated equation."""
    return S.dimension_cardinality(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"))


def aggregate_values_per_bank_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile value per aggregate and reporting bank group."""
    return M.values_by_key(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                           _t(spark, base_dir, "positions"), "bank_group")


def aggregate_values_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile value per aggregate and reporting month."""
    out = M.values_by_key(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                          _t(spark, base_dir, "positions"), "reporting_date")
    return out.select("aggregate_name", "reporting_date", "value")


def aggregate_values_per_country_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile value per aggregate within each country group and in total."""
    groups = _t(spark, base_dir, "country_groups")
    # The membership table is fixed and small; its distinct names size the grid.
    names = [r.group_name for r in groups.select("group_name").distinct().collect()]
    return M.values_by_country_group(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                     _t(spark, base_dir, "positions"), groups, names)


def cross_product_overcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Own-box sums against the merged full and template values."""
    return M.cross_product_overcount(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                     _t(spark, base_dir, "positions"), _t(spark, base_dir, "bank_groups"))


def medium_equation_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Factors and signed, optionally country-scoped terms of accepted equations."""
    return D.medium_terms(_current(spark, base_dir))


def medium_aggregate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed sums, products and ratios of country-scoped box sums."""
    return D.medium_values(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                           _t(spark, base_dir, "positions"), _t(spark, base_dir, "country_groups"))


def registry_aggregate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest registered equation of every aggregate, evaluated on the facts."""
    latest = G.latest_definitions(_t(spark, base_dir, "registry"))
    current = latest.select("aggregate_name", F.col("equation.original_equation").alias("equation"))
    values = M.aggregate_values(current, _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"), FULL)
    return latest.select("aggregate_name", "batch_id").join(values, "aggregate_name").select(
        "aggregate_name", "batch_id", "value", "status"
    )


def position_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions delivered more than once, with their first and last loads."""
    return Rs.position_restatements(_t(spark, base_dir, "positions"))


def aggregate_values_latest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile values counting every position once, at its latest load."""
    table = M.signature_table(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), FULL)
    return M.aggregate_cell_values(table, Rs.latest_cells(_t(spark, base_dir, "positions")), FULL)


def late_loaded_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aggregate, matching positions loaded more than 45 days after month end."""
    return Rs.late_loaded_positions(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                    _t(spark, base_dir, "positions"))


def medium_aggregate_values_per_bank_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medium equations evaluated on each reporting bank group's positions."""
    return D.medium_values_by_key(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                  _t(spark, base_dir, "positions"), _t(spark, base_dir, "country_groups"),
                                  "bank_group")


def template_values_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template-rule value per aggregate and reporting month, bank scope applied."""
    matched = M.matched_cells(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                              _t(spark, base_dir, "positions"), TEMPLATE, _t(spark, base_dir, "bank_groups"),
                              keys=("reporting_date",))
    return matched.groupBy("aggregate_name", "reporting_date").agg(
        F.sum("amount").cast(M.VALUE_TYPE).alias("value")
    )


def aggregate_value_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of every aggregate's full-profile value since the previous reporting date."""
    return V.aggregate_value_movements(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                                       _t(spark, base_dir, "positions"))


def box_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The boxes behind every movement of an aggregate, the one that moved most first."""
    return V.box_movements(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"),
                           _t(spark, base_dir, "positions"))


def position_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every position counted by some simple aggregate, or the reason why by none, per month and form table."""
    return C.position_coverage(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"))


def mapping_version_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple aggregates whose value or status would change if delivered and announced form versions were loaded."""
    mapping = _t(spark, base_dir, "box_mapping")
    delivered = stored(X.mapping_rows_of_forms(_t(spark, base_dir, "mapping_documents"), mapping), "delivered-forms")
    boxes = mapping.unionByName(delivered).unionByName(_t(spark, base_dir, "box_mapping_revisions"))
    return I.mapping_impact(_current(spark, base_dir), mapping, I.latest_versions(boxes), _t(spark, base_dir, "positions"))


def published_script_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value that every published script computes, beside that of its equation."""
    return A.audit_scripts(_t(spark, base_dir, "registry"), _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"))


def position_cell_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loads of positions summed into a stored table of cells."""
    store = scratch_path(spark, "cell-store")
    K.add_loads(_t(spark, base_dir, "positions"), store)
    return K.stored_cells(spark, store)


def aggregate_values_from_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-profile values of the current equations, from the stored cells alone."""
    return K.values_from_cells(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), position_cell_store(spark, base_dir))


def box_signature_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension values that keep positions out of their own box's value."""
    return B.box_signature_mismatches(_t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"))


def aggregate_value_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late loads and restatements revised every aggregate's monthly value."""
    return Y.aggregate_value_vintages(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"))


def aggregate_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten aggregates that share the most positions with each simple aggregate."""
    return O.aggregate_overlap(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"))


def complex_aggregate_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of equations with mixed arithmetic, nested brackets or bank-group scopes within."""
    return E.complex_values(_current(spark, base_dir), _t(spark, base_dir, "box_mapping"), _t(spark, base_dir, "positions"),
                            _t(spark, base_dir, "country_groups"), _t(spark, base_dir, "bank_groups"))

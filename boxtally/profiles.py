"""Comparison profiles: which dimensions an aggregate filters on, and how.

``FULL`` compares fourteen mapping columns with their labels kept and applies no
bank-group scope.  ``TEMPLATE`` compares nine dimensions with labels stripped
from both sides and applies the bank-group scope that the equation text names.

``anchors`` are the dimensions exploded into equi-join keys when fact cells are
matched against signatures.  Each anchor value of a signature is distinct, so a
fact row meets a signature at most once; the other dimensions are tested with
``array_contains`` on the joined pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

# Dimension columns shared by box_mapping and positions, in mapping order.
MAPPING_DIMENSIONS = (
    "table_c", "boxc", "row_map", "col", "z",
    "met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb",
)

# Dimension values that can carry a "(label)" suffix.
LABELLED_DIMENSIONS = ("met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb")

# Names the template rule gives to the mapping columns it profiles.
TEMPLATE_NAMES = {
    "table_c": "tab_value",
    "met": "metrics",
    "mcy": "main_category",
    "bas": "base",
}


@dataclass(frozen=True)
class Profile:
    name: str
    dimensions: tuple[str, ...]
    strip_labels: bool
    bank_scope: bool
    anchors: tuple[str, ...]


FULL = Profile(
    name="full",
    dimensions=MAPPING_DIMENSIONS,
    strip_labels=False,
    bank_scope=False,
    anchors=("boxc",),
)

TEMPLATE = Profile(
    name="template",
    dimensions=("table_c", "met", "mcy", "bas", "cud", "cps", "rcp", "rpr", "mcb"),
    strip_labels=True,
    bank_scope=True,
    # table_c alone is a weak key (a handful of tables per form); pairing it
    # with the counterparty sector keeps the candidate pairs per cell small.
    anchors=("table_c", "cps"),
)

"""Operators over entry-schema DataFrames: joins, products, sums, order, statistics."""

from sparsely.operators.masked import masked_matmul
from sparsely.operators.order import first_cells, highest_of_rows, order_cells
from sparsely.operators.product import (
    chain,
    fits_broadcast,
    gram,
    join_entries,
    matmul,
    matmul_ordered,
    partial_products,
    partial_products_of,
    sum_cells,
)

__all__ = [
    "chain",
    "first_cells",
    "fits_broadcast",
    "gram",
    "highest_of_rows",
    "join_entries",
    "masked_matmul",
    "matmul",
    "matmul_ordered",
    "order_cells",
    "partial_products",
    "partial_products_of",
    "sum_cells",
]

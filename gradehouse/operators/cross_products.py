"""Sums of products between the columns of a tall, sparse matrix.

Correlations and normal equations need the Gram matrix: a matrix's transpose times the matrix. A
self-join would produce a row for every pair of entries in a matrix row. Instead, each task
multiplies its own rows and shuffles only partial sums, at most one per pair of columns.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of integers below 500,000, summed over this many rows, are exact in a double.
_BLOCK_ROWS = 32_768


def compute_cross_products(
    vectors_df: DataFrame,
    products: Mapping[str, tuple[str, str]],
    sum_type: str = "double",
    each_pair_once: bool = False,
) -> DataFrame:
    """Multiply a sparse matrix's transpose by the matrix.

    Args:
        vectors_df: one column, with an array per matrix row. Each element is a struct of a bigint
            ``item`` (the matrix column) and any number of non-null numeric weights.
        products: maps each output column to the two weights to multiply, one from each item.
        sum_type: the type used to aggregate partial sums; a decimal keeps integers exact.
        each_pair_once: pair an item only with those after it in its array.

    Returns:
        ``item_a``, ``item_b`` and the sums, for every pair of items that co-occur in a row.
    """
    weight_pairs = list(products.values())
    output_cols = ["item_a", "item_b", *products]
    block_rows = _BLOCK_ROWS

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def multiply_block(block: pa.ListArray) -> Iterator[list[np.ndarray]]:
        """Yield the product row by row (Gustavson, 1978), using memory linear in the block size."""
        entries = block.flatten()
        weights = {
            name: entries.field(name).to_numpy().astype(float)
            for pair in weight_pairs
            for name in pair
        }
        items, codes, counts = np.unique(
            entries.field("item").to_numpy(), return_inverse=True, return_counts=True
        )
        lengths = block.value_lengths().to_numpy()
        row_length = np.repeat(lengths, lengths)
        row_end = np.repeat(lengths.cumsum(), lengths)
        for item, positions in zip(
            items, np.split(codes.argsort(kind="stable"), counts.cumsum())
        ):
            n_pairs = (
                row_end[positions] - positions - 1
                if each_pair_once
                else row_length[positions]
            )
            if not n_pairs.any():
                continue
            left_idx = np.repeat(positions, n_pairs)
            right_idx = np.arange(len(left_idx)) + np.repeat(
                row_end[positions] - n_pairs.cumsum(), n_pairs
            )
            right_codes = codes[right_idx]
            unique_codes = np.flatnonzero(np.bincount(right_codes))
            sums = [
                np.bincount(right_codes, weights[a][left_idx] * weights[b][right_idx])
                for a, b in weight_pairs
            ]
            yield [
                np.full(len(unique_codes), item),
                items[unique_codes],
                *(total[unique_codes] for total in sums),
            ]

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                if product_rows := list(
                    multiply_block(batch.column(0).slice(start, block_rows))
                ):
                    yield pa.record_batch(
                        [np.concatenate(chunks) for chunks in zip(*product_rows)],
                        output_cols,
                    )

    schema = ", ".join(
        ["item_a long", "item_b long", *(f"{name} double" for name in products)]
    )
    return (
        vectors_df.toDF("entries")
        .mapInArrow(multiply_batches, schema)
        .groupBy("item_a", "item_b")
        .agg(*(F.sum(F.col(name).cast(sum_type)).alias(name) for name in products))
    )

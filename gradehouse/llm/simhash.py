"""SimHash near-deduplication (Charikar, 2002) using connected components of similar fingerprints.

Fingerprints are deduplicated before the similarity search, so any number of exact duplicates adds
only one point to it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradehouse.llm.columns import ascii_lower, document_key, words
from gradehouse.llm.corpus import pack_rows_with_key
from gradehouse.llm.popcount_grid import find_near_duplicate_edges
from gradehouse.operators.components import connected_components
from gradehouse.operators.joins import even_join, lookup
from gradehouse.operators.picking import exclude_by_keys
from gradehouse.operators.staging import stage

# Packs two vote counters into one sum: bit i in the low half and bit i + 32 in the high half.
_PACKED_BIT_MASK = 2**32 + 1


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(document, fingerprint, n_rows)``: the SimHash and row count per document key.

    A bit is set if it is set in over half of the XXH64 hashes of the ASCII-lowercased shingles.
    Text with fewer than ``shingle_words`` words forms a single shingle. Null text and text without
    words get fingerprint zero.
    """
    tokens = F.col("tokens")
    position = F.col("position")
    positions = F.sequence(
        F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
    )
    shingle = F.concat_ws(
        " ", *(F.get(tokens, position + i) for i in range(shingle_words))
    )
    shingle_hash = F.when(F.size(tokens) > 0, F.xxhash64(shingle)).otherwise(0)
    votes = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(_PACKED_BIT_MASK)).alias(
            f"votes_{bit}"
        )
        for bit in range(32)
    ]
    fingerprint = reduce(
        lambda left, right: left.bitwiseOR(right), map(_majority_bit, range(64))
    )
    lowercase_tokens = words(ascii_lower(F.col("text"))).alias("tokens")
    return (
        documents.select(document_key().alias("document"), lowercase_tokens)
        .select("document.*", tokens, F.explode(positions).alias("position"))
        .withColumn("hash", shingle_hash)
        .groupBy("doc_id", "version")
        .agg(
            F.count("*").alias("shingles"),
            F.count_if(position == 0).alias("n_rows"),
            *votes,
        )
        .select(
            F.struct("doc_id", "version").alias("document"),
            fingerprint.alias("fingerprint"),
            "n_rows",
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component; it is null only if all its ids
    are null. Null and empty texts have fingerprint zero, long texts are never truncated, and a tied
    vote leaves its bit unset. Other columns are ignored, and empty input returns no rows.
    """
    return (
        _assign_group_representatives(documents, shingle_words, max_distance)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select(
            "document.doc_id",
            "fingerprint",
            F.col("leader.doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group.

    All columns are preserved. Ties between rows with the same id and text are broken arbitrarily.
    All texts without words belong to one group.
    """
    members = _assign_group_representatives(documents, shingle_words, max_distance)
    is_representative = F.col("document") == F.col("leader")
    duplicates = members.where(~is_representative | (F.col("n_rows") > 1))
    duplicate_keys = stage(
        duplicates.select("document", is_representative.alias("leads"))
    )
    packed_df = pack_rows_with_key(documents)
    deduplicated_df = exclude_by_keys(packed_df, duplicate_keys, "document")
    duplicated_representatives = duplicate_keys.where("leads")
    if not duplicated_representatives.isEmpty():
        exact_duplicates = even_join(
            packed_df, duplicated_representatives, "document", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates.dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def _assign_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute fingerprints and add each group's smallest key (null ids last) as ``leader``."""
    members = stage(compute_fingerprints(documents, shingle_words))
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    nodes = stage(members.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))
    components = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    node_roots = stage(
        even_join(nodes, components, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = node_roots.groupBy("root").agg(
        F.min("first")["document"].alias("leader")
    )
    assignments = lookup(
        node_roots.drop("first"), representatives, "root", spread_by="fingerprint"
    ).drop("root")
    return lookup(members, assignments, "fingerprint", spread_by="document")


def _majority_bit(bit: int) -> Column:
    votes = F.shiftright(f"votes_{bit % 32}", bit // 32 * 32).bitwiseAND(2**32 - 1)
    return F.shiftleft((2 * votes > F.col("shingles")).cast("long"), bit)

"""Deduplicate resent responses by joining each batch against previously seen ids.

Ids are stored as one bitmask per block of 64. Any ids work, but sequential database ids are the most compact, with
dozens of responses per row. The bitmasks are committed atomically with the batch, so a restart sees both or neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.scale.small import broadcast_if_small
from formwide.sources.store import Table, Transaction

SEEN_IDS = Table("seen_ids", "id_block bigint, id_bits bigint", ("id_block",))

# Null ids are treated as a single id, in a sentinel block that no real id maps to.
_NULL_ID_BLOCK = 2**62


def _id_block() -> Column:
    return F.coalesce(F.shiftright("response_id", 6), F.lit(_NULL_ID_BLOCK))


def _bit() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(response_id, 0) & 63))")


def _record_seen_ids(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Add a batch's ids to ``SEEN_IDS`` and return the id blocks that contain duplicates.

    ``resent_bits`` marks ids seen in earlier batches, and ``has_copies`` flags duplicates within this batch.
    """
    by_block = batch_df.groupBy(_id_block().alias("id_block"))
    batch_masks = txn.cache(
        by_block.agg(F.bit_or(_bit()).alias("id_bits"), F.count("*").alias("n_rows"))
    )
    seen_masks = txn.look_up(SEEN_IDS, batch_masks).withColumnRenamed(
        "id_bits", "seen_bits"
    )
    joined = txn.cache(
        batch_masks.join(seen_masks, "id_block", "left").fillna({"seen_bits": 0})
    )
    seen_bits = F.col("seen_bits")
    merged_masks = joined.withColumn("id_bits", seen_bits.bitwiseOR(F.col("id_bits")))
    txn.append(SEEN_IDS, merged_masks, retiring=joined.where(seen_bits != 0))
    return joined.select(
        "id_block",
        seen_bits.bitwiseAND(F.col("id_bits")).alias("resent_bits"),
        (F.col("n_rows") > F.bit_count("id_bits")).alias("has_copies"),
    ).where("resent_bits <> 0 OR has_copies")


def deduplicate_responses(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Return one row for each ``response_id`` not seen in an earlier batch. Call only once per transaction.

    Only blocks that contain duplicates are joined back, so a batch with few duplicates avoids a full shuffle.
    """
    duplicate_blocks = txn.cache(_record_seen_ids(txn, batch_df))
    if not duplicate_blocks.count():
        return batch_df
    flagged = batch_df.withColumn("id_block", _id_block()).join(
        broadcast_if_small(duplicate_blocks), "id_block", "left"
    )
    new_rows = flagged.where(
        F.coalesce("resent_bits", F.lit(0)).bitwiseAND(_bit()) == 0
    )
    unique_rows = new_rows.where("has_copies IS NOT TRUE")
    return unique_rows.unionByName(
        new_rows.where("has_copies").dropDuplicates(["response_id"])
    ).select(*batch_df.columns)

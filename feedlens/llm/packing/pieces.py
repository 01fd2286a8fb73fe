"""Tokenize documents and split long ones into pieces that fit in a sequence."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import split_batch
from feedlens.llm.corpus import null_to_empty
from feedlens.llm.packing.tokens import ID_BYTES, Vocabulary, serialize_ids

_SLICE_BYTES = 1 << 20


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each text, append EOS and split it into ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` tokens are split, and only the last piece may be shorter
    than that. ``start`` is the piece's token offset in the document. A null or empty text yields
    just the EOS token. Duplicate rows and rows with a null id each produce their own pieces; other
    columns are ignored.
    """
    create_encoder = vocabulary.encoder_factory()
    eos_suffix = serialize_ids([vocabulary.end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder()
        for rows in (
            rows for batch in batches for rows in split_batch(batch, _SLICE_BYTES)
        ):
            encoded_docs = [ids + eos_suffix for ids in encoder.encode(rows["text"])]
            row_indices, piece_indices, pieces = zip(
                *(
                    (row_index, piece_index, ids[start : start + piece_bytes])
                    for row_index, ids in enumerate(encoded_docs)
                    for piece_index, start in enumerate(range(0, len(ids), piece_bytes))
                )
            )
            columns = [
                rows["doc_id"].take(list(row_indices)),
                pa.array(piece_indices, pa.int32()),
                pieces,
            ]
            yield pa.record_batch(dict(zip(("doc_id", "piece", "ids"), columns)))

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )

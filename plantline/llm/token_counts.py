"""Number of tokens of each text under a SentencePiece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 4_000
BATCH_BYTES = 1_000_000
_BLANKS = " ▁"


def split_at_blanks(text: str, size: int = PIECE_BYTES) -> Iterator[str]:
    """Cut a text into parts that encode to the same tokens as the whole.

    A cut replaces one blank between two other characters: the encoder puts
    a blank before each text, and no piece has a blank after another
    character. A run without such a blank stays in one part.
    """
    start = 0
    blank = re.compile(f"(?<=[^{_BLANKS}]) (?=[^{_BLANKS}])")
    while len(text) - start > size and (cut := blank.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def count_batch(processor, texts: list[str | None], batch_bytes: int = BATCH_BYTES) -> list[int]:
    """Token counts of the texts; the encoder gets parts of about batch_bytes at a time."""
    counts, parts, owners, size = [0] * len(texts), [], [], 0

    def flush() -> None:
        for i, ids in zip(owners, processor.encode(parts, num_threads=1)):
            counts[i] += len(ids)
        parts.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in split_at_blanks(text or ""):
            parts.append(part)
            owners.append(i)
            size += len(part)
            if size >= batch_bytes:
                flush()
                size = 0
    flush()
    return counts


def has_inner_blank(processor) -> bool:
    """Whether a piece of the vocabulary has a blank after another character, which makes cuts unsafe."""
    return any(re.search("[^▁]▁", processor.id_to_piece(i)) for i in range(processor.vocab_size()))


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """One row per document: its id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    model holds the bytes of a SentencePiece model file. Begin, end and
    other added tokens don't count. A null text counts as empty; repeated
    rows give repeated results; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if has_inner_blank(processor):
            raise ValueError("this vocabulary joins words across blanks")
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                 pa.array(count_batch(processor, texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Byte-level BPE encoding and decoding of whole texts, however long.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel, each from its own start. Where the pre-token boundaries of a chunk
and of the next one first meet in their overlap, the split has found its way
back, and all later boundaries are those of the whole text; there the text is
cut for good. If they never meet, as inside one endless word, the chunks stay
together. Pieces are then encoded on their own and joined. Decoding puts the
tokens' bytes one after another.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wholesail.llm.tables import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 50_000, 1_000


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoder, all tokens' bytes in a row, and where each token starts."""
    tokens = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    by_id = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        by_id[rank] = token
    starts = np.append(0, np.cumsum([len(x) for x in by_id]))
    encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
    return encoder, np.frombuffer(b"".join(by_id), np.uint8), starts


def encode_texts(df: DataFrame, ranks: bytes, text_column: str = "text", tokens_column: str = "tokens", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``df`` with the token ids of each text, as little-endian unsigned 32-bit
    integers in one binary value.

    ``ranks`` is the content of a rank file: a base64 token and its rank on each
    line. No special tokens are used. A null text counts as empty and gives an
    empty value. A column that has the name of the result is replaced.
    """
    df = df.select([c for c in df.columns if c != tokens_column])
    is_long = F.coalesce(F.char_length(text_column) > chunk, F.lit(False))
    short = _encoded(df.filter(~is_long), ranks, text_column, tokens_column)
    # Long texts get a number of their own, as rows may repeat.
    numbered = df.filter(is_long).select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("text_no"))
    long = stored(numbered, "long-texts")
    pieces = _pieces(long.select("text_no", F.col(f"row.{text_column}").alias("text")), chunk, overlap)
    part = F.struct("start", tokens_column)
    joined = (
        _encoded(pieces, ranks, "text", tokens_column).groupBy("text_no").agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select("text_no", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p[tokens_column])), "")).alias(tokens_column))
    )
    return short.unionByName(long.join(joined, "text_no").select("row.*", tokens_column))


def _encoded(df: DataFrame, ranks: bytes, text_column: str, tokens_column: str) -> DataFrame:
    keep = df.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _vocabulary(ranks)[0]
        for batch in batches:
            # Few texts at a time: their ids take more room than they do.
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [encoder.encode_to_numpy(x.as_py() or "", disallowed_special=()).astype("<u4").tobytes() for x in rows.column(text_column)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], names=[*keep, tokens_column])

    return df.mapInArrow(encode, T.StructType([*df.schema.fields, T.StructField(tokens_column, T.BinaryType())]))


def _pieces(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``text_no, start, text``: texts cut where pre-tokens surely begin."""
    count = F.ceil(F.char_length("text") / chunk).cast("int")
    chunks = texts.select("text_no", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("k")).select(
        "text_no", "k", F.substr("text", F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("text")
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for text in batch.column("text").to_pylist():
                starts = np.array([m.start() for m in pattern.finditer(text)])
                heads.append(starts[starts < overlap])
                tails.append(starts[starts >= chunk] - chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_no"), batch.column("k"), pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                names=["text_no", "k", "heads", "tails"],
            )

    found = chunks.mapInArrow(split, "text_no long, k int, heads array<int>, tails array<int>")
    # The first chunk starts right, and so does each one from where it meets
    # the one before. A chunk that never meets it can't vouch for the next.
    order = Window.partitionBy("text_no").orderBy("k")
    meets = F.array_min(F.array_intersect(F.lag("tails").over(order), F.filter("heads", lambda x: x > 0)))
    met = found.select("text_no", "k", meets.alias("meets"))
    sure = F.min(F.when((F.col("k") > 0) & F.col("meets").isNull(), F.col("k"))).over(Window.partitionBy("text_no"))
    cuts = (
        met.withColumn("lost", sure).filter("k > 0 and meets is not null and (lost is null or k < lost)")
        .groupBy("text_no").agg(F.sort_array(F.collect_list(F.col("k") * chunk + F.col("meets"))).alias("cuts"))
    )
    starts = F.concat(F.array(F.lit(0)), F.coalesce("cuts", F.array().cast("array<int>")))
    ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.char_length("text")))
    return texts.join(cuts, "text_no", "left").select(
        "text_no", "text", F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("cut")
    ).select("text_no", F.col("cut.start").alias("start"), F.substr("text", F.col("cut.start") + 1, F.col("cut.end") - F.col("cut.start")).alias("text"))


def decode_tokens(df: DataFrame, ranks: bytes, tokens_column: str = "tokens", bytes_column: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each row's tokens stand for. A null value
    counts as no tokens."""
    df = df.select([c for c in df.columns if c != bytes_column])
    keep = df.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, data, starts = _vocabulary(ranks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [_bytes(np.frombuffer(x.as_py() or b"", "<u4"), data, starts) for x in rows.column(tokens_column)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*keep, bytes_column])

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(bytes_column, T.BinaryType())]))


def _bytes(ids: np.ndarray, data: np.ndarray, starts: np.ndarray) -> bytes:
    begin = starts[ids]
    length = starts[ids + 1] - begin
    shift = begin - np.append(0, np.cumsum(length))[:-1]
    return data[np.repeat(shift, length) + np.arange(length.sum())].tobytes()

"""Byte-level BPE tokenization using a lookup table of the corpus's distinct words.

Spark splits the texts into words, each distinct word is encoded once, and its token ids are joined
back to each occurrence. To keep that join small and free of hot keys, documents are first grouped
into blocks, each with a deduplicated word list. Only those lists are shuffled.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from molinete.llm.batches import make_udf, buffer_batches, map_batches, release_memory
from molinete.llm.storage import store, materialize_bucketed
from molinete.llm.text import text_or_empty, split_words

BLOCK_BYTES = 64 * 1024 * 1024

# Splits only where the byte-level pre-tokenizer does: after a run of letters and around whitespace.
# A code point unknown to the JVM may be a newer Unicode letter, so a letter run never ends at one.
_WORD_PATTERN = r" ?\p{L}++(?!\p{Cn})| ?\S+|\s+(?!\S)|\s+"
# Bytes that map to their own code point in a byte-level vocabulary.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLOCK_SCHEMA = "block long, words array<string>, doc_ids array<long>, lengths array<int>, slots binary"
_ENCODED_SCHEMA = "doc_id long, ids array<int>, packed_ids binary"
_DOCS_PER_BATCH = 512
# Sending a row to Python costs far more than a join, so each row looks up several token ids.
_IDS_PER_ROW = 8


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
        or pre_tokenizer.add_prefix_space
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(
    docs: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row into `doc_id`, `ids` and `packed_ids` (the ids as little-endian uint32).

    The ids match the tokenizer's output for the whole text, without adding special tokens. Null
    and empty texts yield no tokens. Null document ids and duplicate rows are preserved.
    `block_bytes` limits how much a task buffers and does not affect the result.
    """
    words = docs.select(col("doc_id").cast("long"), _split(text_or_empty(), tokenizer))
    blocks = map_batches(
        words, lambda batches: _group_into_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize_bucketed(blocks, "block")
    word_slots = blocks.select("block", posexplode("words").alias("slot", "word"))
    lookup = materialize_bucketed(
        _encode_words(word_slots.select("word").distinct(), tokenizer), "word"
    )
    placed_ids = store(word_slots.join(lookup.hint("merge"), "word").drop("word"))
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(placed_ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(_assemble_token_ids, _ENCODED_SCHEMA)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each row's `ids` with the decoded `text`, including special tokens.

    Unknown ids are skipped, null `ids` are treated as empty, and invalid UTF-8 becomes U+FFFD. An
    existing `text` column is overwritten. The vocabulary is broadcast, which avoids a shuffle and
    keeps each row's pieces contiguous.
    """
    other_cols = [df[f"`{name}`"] for name in df.drop("ids", "text").columns]
    last_index = greatest(array_size("ids") - 1, lit(0))
    chunks = df.select(
        struct(lit(True).alias("text"), *other_cols).alias("row"),
        "ids",
        explode(sequence(lit(0), last_index, lit(_IDS_PER_ROW))).alias("start"),
    )
    vocabulary = broadcast(store(build_vocab_table(df.sparkSession, tokenizer)))
    for n in range(_IDS_PER_ROW):
        join_condition = get("ids", col("start") + n) == col(f"id_{n}")
        chunks = chunks.join(
            vocabulary.toDF(f"id_{n}", f"piece_{n}"), join_condition, "left"
        )
    piece = concat(*(coalesce(f"piece_{n}", lit(b"")) for n in range(_IDS_PER_ROW)))
    pieces = chunks.select(when(col("start") == 0, col("row")), piece).toDF(
        "row", "piece"
    )
    schema = f"{pieces.select('row').schema.toDDL()}, text string"
    decoded = map_batches(
        pieces, lambda batches: buffer_batches(_concat_pieces(batches)), schema
    )
    return decoded.select(
        *(col("row")[n].alias(n) for n in df.select(other_cols).columns), "text"
    )


def build_vocab_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Build a lookup table from each token `id` to its bytes (`piece`)."""
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = dict(zip(map(chr, _PRINTABLE_BYTES), _PRINTABLE_BYTES))
    char_to_byte |= dict(zip(map(chr, count(256)), unprintable))
    vocabulary = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.createDataFrame(pa.table({"id": ids, "piece": pieces}))


def _split(text: Column, tokenizer: Tokenizer) -> Column:
    """Split text into `words` that encode to the same ids in isolation as in context."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    words = split_words(text, f"(?U){_WORD_PATTERN}")
    if not added_tokens:
        return words.alias("words")
    special_pattern = "|".join(
        rf"\Q{token}\E" for token in sorted(added_tokens, key=len, reverse=True)
    )
    segments = split_words(text, rf"(?s){special_pattern}|.+?(?={special_pattern}|\z)")
    segment_words = transform(
        segments,
        lambda part: split_words(part, f"(?U){special_pattern}|{_WORD_PATTERN}"),
    )
    has_special = exists(lit(added_tokens), lambda token: text.contains(token))
    return when(has_special, flatten(segment_words)).otherwise(words).alias("words")


def _encode_words(words: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the packed token `ids` of each `word`."""
    tokenizer_bc = words.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_word(word: str) -> bytes:
        return np.array(
            tokenizer_bc.value.encode(word, add_special_tokens=False).ids,
            _TOKEN_ID_DTYPE,
        ).tobytes()

    encode_udf = make_udf(words.sparkSession, encode_word, "binary")
    return words.sortWithinPartitions("word").withColumn("ids", encode_udf("word"))


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group batches of document ids and word lists into blocks, yielding one row per block."""
    release_memory()
    block_ids = count(TaskContext.get().partitionId() << 32)
    buffered, n_bytes = [], 0
    for batch in batches:
        words = batch["words"]
        buffered.append(
            (
                batch["doc_id"],
                words.value_lengths(),
                words.flatten().dictionary_encode(),
            )
        )
        n_bytes += batch.nbytes
        if n_bytes >= block_bytes:
            yield _build_block(next(block_ids), *zip(*buffered))
            buffered, n_bytes = [], 0
    if buffered:
        yield _build_block(next(block_ids), *zip(*buffered))
    buffered.clear()
    release_memory()


def _build_block(
    block_id: int, doc_ids: tuple, lengths: tuple, words: tuple
) -> pa.RecordBatch:
    """Build a block's word dictionary, most frequent first, and each occurrence's index (slot)."""
    all_words = pa.concat_arrays(words)
    codes = all_words.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    slots = np.argsort(by_frequency).astype(_TOKEN_ID_DTYPE)[codes]
    # Most slots are small, so their bytes compress best when grouped by significance.
    byte_planes = slots.view(np.uint8).reshape(-1, _TOKEN_ID_DTYPE.itemsize).T.tobytes()
    arrays = (
        all_words.dictionary.take(by_frequency),
        pa.concat_arrays(doc_ids),
        pa.concat_arrays(lengths),
    )
    columns = [pa.ListArray.from_arrays([0, len(values)], values) for values in arrays]
    compressed_slots = pa.array([pa.compress(byte_planes, "zstd", asbytes=True)])
    names = ["block", "words", "doc_ids", "lengths", "slots"]
    return pa.record_batch(
        [pa.array([block_id]), *columns, compressed_slots], names=names
    )


def _assemble_token_ids(block: pa.Table, placed_ids: pa.Table) -> pa.Table:
    """Assemble the token ids of each document in a block by looking up its words by slot."""
    release_memory()
    doc_ids = block["doc_ids"][0].values
    doc_offsets = np.r_[0, np.cumsum(block["lengths"][0].values.to_numpy())]
    byte_planes = pa.decompress(
        block["slots"][0].as_buffer(),
        _TOKEN_ID_DTYPE.itemsize * doc_offsets[-1],
        "zstd",
    )
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(
        _TOKEN_ID_DTYPE.itemsize, -1
    )
    ids_by_slot = placed_ids.sort_by("slot")["ids"].combine_chunks()
    batches = []
    for start in range(0, len(doc_ids), _DOCS_PER_BATCH):
        offsets = doc_offsets[start : start + _DOCS_PER_BATCH + 1]
        slots = np.frombuffer(
            byte_planes[:, offsets[0] : offsets[-1]].T.tobytes(), _TOKEN_ID_DTYPE
        )
        packed = _concat_byte_ranges(ids_by_slot.take(slots), offsets - offsets[0])
        columns = [
            doc_ids[start : start + _DOCS_PER_BATCH],
            _unpack_ids(packed),
            packed,
        ]
        batches.append(pa.record_batch(columns, names=["doc_id", "ids", "packed_ids"]))
    release_memory()
    return pa.Table.from_batches(batches)


def _concat_byte_ranges(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), values), b""
    )


def _unpack_ids(packed: pa.Array) -> pa.Array:
    """Return a zero-copy view of packed ids as lists of integers."""
    offsets = (
        np.r_[0, np.cumsum(pc.binary_length(packed).to_numpy())]
        // _TOKEN_ID_DTYPE.itemsize
    )
    ids = np.frombuffer(packed.buffers()[2], "<i4", offsets[-1])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into texts. A non-null `row` marks the first piece of that row's text."""
    release_memory()
    rows, texts = [], []
    for batch in batches:
        row_starts = (
            pc.indices_nonzero(batch["row"].is_valid()).to_numpy().astype(np.int64)
        )
        continuation, *new_texts = _concat_byte_ranges(
            batch["piece"], np.r_[0, row_starts, len(batch)]
        ).to_pylist()
        if continuation:
            texts[-1] += continuation
        if new_texts and len(texts) >= _DOCS_PER_BATCH:
            yield _build_decoded_batch(rows, texts)
            rows, texts = [], []
        if new_texts:
            rows.append(batch["row"].take(row_starts))
            texts += map(bytearray, new_texts)
    if texts:
        yield _build_decoded_batch(rows, texts)


def _build_decoded_batch(
    rows: list[pa.Array], texts: list[bytearray]
) -> pa.RecordBatch:
    strings = pa.array([text.decode(errors="replace") for text in texts], pa.string())
    return pa.record_batch([pa.concat_arrays(rows), strings], names=["row", "text"])

"""Token ids of a corpus as bit-packed blocks in files, in document order.

File format: Parquet, one row per block of whole documents.

    part, block      the writing task and the block's number in it; (part, block) orders the stream
    first_token      ids in earlier blocks of the same part
    width            bits per id: the fewest that hold every id of the vocabulary
    doc_ids, starts  the block's documents and where each begins, counted in ids; a last entry closes
    packed           the ids, ``width`` bits each, least significant bit first

Id ``k`` of a block begins at bit ``k * width``, so any range can be read without
unpacking what lies before it.  ``parts`` beside ``blocks`` holds the ids of each part.

Defined results: a null or empty text is stored as just the end id; repeated rows are
stored each; null ids come first; an empty table gives an empty file set; other columns
are ignored.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabclass.llm.common import read_documents, text_of
from tabclass.llm.words import slices, split_words
from tabclass.session import work_path

BLOCKS = ("part bigint, block int, first_token bigint, width int, doc_ids array<bigint>, "
          "starts array<int>, packed binary")
#: A block closes once it holds this many ids.
BLOCK_TOKENS = 65_536
#: Words whose ids a task remembers before it starts afresh.
KNOWN_WORDS = 1_000_000


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, least significant bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids.astype("<u4")[:, None] >> np.arange(width, dtype="<u4")) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only their bytes."""
    first = start * width // 8
    part = np.frombuffer(packed, np.uint8, count=-(-stop * width // 8) - first, offset=first)
    if width in (8, 16, 32):
        return part.view(f"<u{width // 8}").astype("<u4")
    skip = start * width - 8 * first
    bits = np.unpackbits(part, bitorder="little")[skip:skip + (stop - start) * width]
    return (bits.reshape(-1, width).astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


# A word that ends in a letter or digit, then marks that no tokenizer rule joins to it.  Words with the dotted
# capital I are not split: in lower case it ends in a combining mark, which does join them.
_CLOSED = r"^(?P<core>.*[\pL\pN])(?P<marks>[!#$%&*,.:;?|]+)$"
_DOTTED_I = "\u0130"


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case and never joins across either
    white space or the end of a word.

    A text's ids are then those of its words one after another, and a word's those of
    its letters and of the marks behind them.  Each distinct part is encoded once per task.
    """

    def __init__(self, path: str):
        # A task has one core: the tokenizer's own threads would only take time from other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.path = path
        self.known: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[bytes]:
        new = [part for part in parts if part not in self.known]
        for part, found in zip(new, _tokenizer(self.path).encode_batch_fast(new, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        return [self.known[part] for part in parts]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and where each text begins in them, with a closing entry."""
        words = split_words(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        whole = pc.match_substring(words.distinct, _DOTTED_I)
        splittable = pc.if_else(whole, None, words.distinct) if pc.any(whole).as_py() else words.distinct
        closed = pc.extract_regex(splittable, pattern=_CLOSED)
        core = pc.coalesce(pc.struct_field(closed, "core"), words.distinct)
        # The strings of special tokens are told apart by case.
        core = pc.if_else(pc.match_substring(core, "<"), core, pc.ascii_lower(core)).dictionary_encode()
        marks = pc.fill_null(pc.struct_field(closed, "marks"), "").dictionary_encode()
        ids = self._ids(core.dictionary.to_pylist())
        other = self._ids(marks.dictionary.to_pylist())
        length = np.fromiter(map(len, ids + other), np.int64, len(ids) + len(other)) // 4
        table, begin = np.frombuffer(b"".join(ids + other), "<u4"), np.cumsum(length) - length
        parts = np.stack([core.indices.to_numpy(), marks.indices.to_numpy() + len(ids)], axis=1)
        codes = parts[words.codes].ravel()
        sizes = length[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(begin[codes] - ends[:-1], sizes)
        return table[at], ends[2 * words.starts]


def _block_writer(path: str, width: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: documents in, packed blocks of whole documents out."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, written, block, held, ids_held = WordEncoder(path), 0, 0, [], 0

        def closed() -> pa.RecordBatch:
            starts = np.concatenate([[0], np.cumsum([len(ids) for _, ids in held])])
            packed = pack_bits(np.concatenate([ids for _, ids in held]), width)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "first_token": written, "width": width,
                "doc_ids": [doc for doc, _ in held], "starts": starts.tolist(), "packed": packed}],
                schema=_BLOCK_ARROW)

        for batch in batches:
            for piece in slices(batch, "text"):
                ids, starts = encode(piece["text"])
                for row, doc in enumerate(piece["doc_id"].to_pylist()):
                    part = piece["part"][row].as_py() if not held and not written else part
                    held.append((doc, np.append(ids[starts[row]:starts[row + 1]], np.uint32(end_id))))
                    ids_held += len(held[-1][1])
                    if ids_held >= BLOCK_TOKENS:
                        yield closed()
                        written, block, held, ids_held = written + ids_held, block + 1, [], 0
        if held:
            yield closed()

    return write


_BLOCK_ARROW = pa.schema([
    ("part", pa.int64()), ("block", pa.int32()), ("first_token", pa.int64()), ("width", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("packed", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text, append ``end_id`` to each and write the ids in ascending doc_id order."""
    width = max(1, (_tokenizer(tokenizer_file).get_vocab_size() - 1).bit_length(), end_id.bit_length())
    ordered = (docs.select("doc_id", text_of(docs).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().cast("bigint").alias("part")))
    blocks = ordered.mapInArrow(_block_writer(tokenizer_file, width, end_id), BLOCKS)
    blocks.write.parquet(f"{path}/blocks")
    spark = docs.sparkSession
    sizes = (spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
             .groupBy("part").agg(F.sum(F.element_at("starts", -1).cast("bigint")).alias("tokens")))
    sizes.coalesce(1).write.parquet(f"{path}/parts")


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file set with ``first_token`` counted over the whole stream.

    ``parts`` has one row per writing task, which bounds the window and the broadcast.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (spark.read.schema("part bigint, tokens bigint").parquet(f"{path}/parts")
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset")))
    return (spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(F.broadcast(parts), "part")
            .withColumn("first_token", F.col("first_token") + F.col("offset")).drop("offset"))


def read_tokens(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of the stream, reading only the blocks that hold them."""
    stop = start + count
    last = F.element_at("starts", -1)
    blocks = (read_blocks(spark, path)
              .where((F.col("first_token") < stop) & (F.col("first_token") + last > start))
              .select("first_token", "width", last.alias("ids"), "packed").orderBy("first_token").collect())
    found = [unpack_bits(bytes(b["packed"]), b["width"], max(0, start - b["first_token"]),
                         min(b["ids"], stop - b["first_token"])) for b in blocks]
    return np.concatenate(found) if found else np.zeros(0, "<u4")


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            starts = block["starts"]
            ids = unpack_bits(block["packed"], block["width"], 0, starts[-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array([block["first_token"] + s for s in starts[:-1]], pa.int64()),
                "n_tokens": pa.array(np.diff(starts), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64())})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back from its ids: place in the stream, length and checksum."""
    return read_blocks(spark, path).mapInArrow(
        _document_rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document to packed files and return the index read from them."""
    path = work_path(spark, "tokens", unique=True)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_file)
    return token_index(spark, path)

"""Fill-in-the-middle examples: texts cut at two token boundaries and put in another order.

A token is a word with the white space before it; white space at the end of a text is a
token of its own.  The boundaries of a text's tokens form a set whose members are found
by rank, which turns two drawn token numbers into the places to cut at.  A document's
draws depend on the seed and its doc_id alone, so reruns and other partitionings agree.

Defined results: a null text counts as empty, an empty text stays as it is, as does one
that contains a mark; a null doc_id draws as an empty id; repeated rows give repeated
results; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.boundaries import BoundarySet
from tabclass.llm.common import read_documents, text_of
from tabclass.llm.words import slices

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RESULT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def token_boundaries(text: str) -> BoundarySet:
    """0 and the end of every token, in code points."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word = (points != 32) & ((points < 9) | (points > 13))
    ends = np.flatnonzero(word & ~np.append(word[1:], False)) + 1
    if word.size and not word[-1]:
        ends = np.append(ends, word.size)
    return BoundarySet(np.append(0, ends))


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12)]


def rearrange(text: str, numbers: list[int], percent: int, suffix_first_percent: int
              ) -> tuple[int, str, int | None, int | None, str]:
    """(tokens, form, code points of the prefix and of the middle, output) of one text."""
    ends = token_boundaries(text)
    n = len(ends) - 1
    if not text or numbers[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    start, stop = (ends.select(rank) for rank in sorted(number % (n + 1) for number in numbers[:2]))
    before, between, after = PREFIX + text[:start], MIDDLE + text[start:stop], SUFFIX + text[stop:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, start, stop - start, after + before + between
    return n, PREFIX_FIRST, start, stop - start, before + after + between


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its ``output``: ``percent`` of the texts are rearranged, the others stay plain.

    ``suffix_first_percent`` of the rearranged texts begin with their suffix (``spm``), the
    others with their prefix (``psm``).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = [rearrange(text.as_py(), draws(seed, doc_id.as_py()), percent, suffix_first_percent)
                        for doc_id, text in zip(piece["doc_id"], piece["text"])]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                made = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], *made], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), text_of(docs).alias("text")).mapInArrow(cut, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cuts, with digests of its output and of the text rebuilt from that output."""
    made = fill_in_middle(read_documents(spark, tables_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to a secret-like name, access key ids and long hex
strings.  Besides these, every run of key characters is a candidate.  A window
slides over it while the counts of its characters are kept up to date; where the
Shannon entropy reaches that of random strings of the run's character class, the windows
joined together are reported.  An allow-list keeps harmless random-looking
strings out of the entropy spans; it never removes a known form.

Defined results: a null or empty text has no spans; repeated rows are reported each;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabclass.llm.common import read_documents, text_of

Span = tuple[str, int, int]

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of this class use at least ``symbols`` characters if random; ``window`` of them are looked at together."""

    pattern: re.Pattern[str]
    window: int
    symbols: int


@functools.cache
def random_bits(symbols: int, window: int) -> float:
    """The entropy that 99.5% of random strings of ``window`` characters out of ``symbols`` reach."""
    drawn = np.random.default_rng(0).integers(0, symbols, (20_000, window))
    counts = (drawn[:, :, None] == np.arange(symbols, dtype=np.int8)).sum(axis=1)
    spread = (counts * np.log2(np.maximum(counts, 1))).sum(axis=1) / window
    return float(math.log2(window) - np.quantile(spread, 0.995, method="higher"))


#: The first class that matches a whole candidate applies.
CLASSES = (
    CharacterClass(re.compile(r"[0-9]+"), 32, 10),
    CharacterClass(re.compile(r"[0-9a-fA-F-]+"), 24, 16),
    CharacterClass(re.compile(r"(?:[a-z]+|[A-Z]+)=*"), 20, 26),
    CharacterClass(re.compile(r"(?:[a-z0-9]+|[A-Z0-9]+)=*"), 20, 32),
    CharacterClass(re.compile(r"[A-Za-z0-9]+"), 20, 58),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 64),
)
#: A word of fewer letters than a key, or a short number; possessive, so that it matches in one way only.
_PART = r"(?:[A-Z]?[a-z]{1,18}+|[A-Z]{1,19}+|[0-9]{1,4}+)"
#: Random-looking but harmless: UUIDs, and words or paths joined by dashes and the like.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(rf"{_PART}(?:[-_/=+]++{_PART})*+[-_/=+]*+"),
)


# Letters of one case too many for _PART: a key, or a long word.
_LONG_WORD = re.compile(r"[A-Z]?[a-z]{19,}+|[A-Z]{20,}+")
#: Frequent pairs of letters in English, French, German and Spanish words.
COMMON_PAIRS = frozenset("""
ab ac ad ai al am an ar as at au be bl ca ce ch ci ck co ct da de di do du ea ec ed ee ei el em en er es et eu fe fi fo fr
ga ge gr gu ha he hi ho ht ia ic id ie ig il im in io ir is it iv ke la ld le li ll lo ly ma me mi mo na nc nd ne ng ni no
nt ol om on op or os ou pa pe pl po pr qu ra re ri ro rs rt sc se sh si so sp ss st su ta te th ti to tr ts tu ue un ur us
ut ve vi we wi ze""".split())
#: Words have at least this share of common pairs; of random strings of 20 letters, one in 200 does.
WORD_PAIRS = 0.5


def shortened(word: re.Match[str]) -> str:
    """A short word in place of a long one; random letters stay as they are."""
    letters = word.group().lower()
    common = sum(letters[at:at + 2] in COMMON_PAIRS for at in range(len(letters) - 1))
    return "word" if common >= WORD_PAIRS * (len(letters) - 1) else word.group()


def known_spans(text: str) -> list[Span]:
    """Assignments, access key ids and hex strings, leftmost and not overlapping within a kind."""
    spans = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return spans


def random_windows(value: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``value`` whose Shannon entropy is at least ``bits``.

    Entropy is log2(w) - sum(c log2 c) / w over the character counts c, so moving
    the window by one character changes two terms of the sum.
    """
    window = min(window, len(value))
    term = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, most = 0.0, window * (math.log2(window) - bits) + 1e-9
    begin = end = -1
    for at, char in enumerate(value):
        if at >= window:
            gone = value[at - window]
            c = counts[gone]
            total += term[c - 1] - term[c]
            counts[gone] = c - 1
        c = counts.get(char, 0)
        total += term[c + 1] - term[c]
        counts[char] = c + 1
        if at >= window - 1 and total <= most:
            start = at - window + 1
            if start > end:
                if end > 0:
                    yield begin, end
                begin = start
            end = at + 1
    if end > 0:
        yield begin, end


def entropy_spans(text: str, classes: Iterable[CharacterClass] = CLASSES,
                  allowed: Iterable[re.Pattern[str]] = ALLOWED) -> list[Span]:
    """Random stretches of key characters that no allowed pattern covers as a whole."""
    spans = []
    for m in _CANDIDATE.finditer(text):
        value = m.group()
        plain = _LONG_WORD.sub(shortened, value)
        if any(a.fullmatch(plain) for a in allowed):
            continue
        kind = next((c for c in classes if c.pattern.fullmatch(value)), None)
        if kind:
            bits = random_bits(kind.symbols, min(kind.window, len(value)))
            spans += [("entropy", m.start() + a, m.start() + b)
                      for a, b in random_windows(value, kind.window, bits)]
    return spans


def _joined(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


RESULT = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_entropy bigint, "
          "base_sha256 string, spans string")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "n_entropy", "sha", "spans")}
        for value in batch["text"]:
            text = value.as_py()
            known, random = known_spans(text), entropy_spans(text)
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(s[0] == kind for s in known + random))
            out["sha"].append(hashlib.sha256(_joined(known).encode()).hexdigest())
            out["spans"].append(_joined(known + random))
        counts = [pa.array(out[f"n_{kind}"], pa.int64()) for kind in KINDS]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, pa.array(out["sha"], pa.string()), pa.array(out["spans"], pa.string())],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts by kind, a digest of the known forms and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by start.
    """
    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(_scan, RESULT)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the credentials found in its text."""
    return find_secrets(read_documents(spark, tables_dir))

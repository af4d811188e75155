"""Judge text quality by rules that vote, without labels.

Each rule finds a text good or poor, or abstains.  Of the whole corpus only the patterns of
votes and how often each occurs are gathered; a handful of rules has few patterns, so
expectation maximisation runs on the full counts.  It estimates how often each rule is right
about good and about poor texts, and from that how likely a text with a given pattern is good.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches
from trendline.session import stored

SYMBOLS = b"#*$%&|<>"
CAPITALS, SMALL, DIGITS = (bytes(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}")
LONE_MARKS = re.compile(rb"(?<!\S)[!-/:-@\[-`{-~]+(?!\S)")
# Frequent short words of English, German, French and Spanish, which running text is full of.
COMMON_WORDS = frozenset(
    "the of and to in is that was for with as on be at by this are or from an a "
    "der die das und ist nicht mit ein eine zu den von für auf im dem des sich "
    "le la les est et un une dans que qui pour pas sur du en au "
    "el los las y es una por con para del se no lo".encode().split())
# Texts of fewer words fail whatever the rules say, as do those with a larger percentage of words
# in windows of so many words that occur twice.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5
# Each rule's measure, and up to which value it votes good and from which value poor.
RULES = {
    "symbols per word": (0.02, 0.1),
    "capitals among letters": (0.1, 0.3),
    "words in repeated windows": (0.05, 0.2),
    "words that occurred before": (0.5, 0.7),
    "marks and digits among characters": (0.1, 0.25),
    "runs of marks per word": (0.02, 0.2),
    "words of marks alone": (0.05, 0.2),
    "repeated lines": (0.1, 0.3),
    "words other than common ones": (0.9, 0.98),
    "mean word length off 5.5": (1.5, 3.5),
}


def repeated_words(words: list[bytes]) -> int:
    """Number of words within windows that occur at least twice, the first time included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    one = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    window, kinds = one[:count], len(numbers)
    for i in range(1, WINDOW):  # numbered anew after each word, so that numbers stay small
        window, times = np.unique(window * kinds + one[i:i + count], return_inverse=True, return_counts=True)[1:]
        if times.max() == 1:
            return 0
    change = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[window] > 1)
    change[again] += 1
    change[again + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def measure(text: str | None) -> tuple[list[int], list[float | None]]:
    """Base counts of a text, and the measure of each rule; None where a rule cannot tell."""
    raw = (text or "").encode()
    words = raw.split()
    n, joined = len(words), b"".join(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    symbols, repeated = len(raw) - len(raw.translate(None, SYMBOLS)), repeated_words(words)
    chars, again = len(text or "") - len(raw) + len(joined), len(lines) - len(set(lines))
    base = [n, chars, symbols, again, repeated]
    if not n:
        return base, [None] * len(RULES)
    capitals, small, digits = (len(joined) - len(joined.translate(None, c)) for c in (CAPITALS, SMALL, DIGITS))
    beyond = len(joined) - len(joined.translate(None, bytes(range(128, 256))))
    latin = capitals + small > beyond
    return base, [
        symbols / n,
        capitals / (capitals + small) if latin and capitals + small >= 20 else None,
        repeated / n if n >= 2 * WINDOW else None,
        1 - len(set(words)) / n if 20 <= n <= 2000 else None,
        1 - (capitals + small + beyond) / len(joined),
        len(MARKS.findall(raw)) / n,
        len(LONE_MARKS.findall(raw)) / n,
        again / len(lines) if len(lines) > 1 else None,
        1 - sum(w in COMMON_WORDS for w in raw.lower().split()) / n if latin and n >= 20 else None,
        abs(chars / n - 5.5) if latin else None,
    ]


def vote(values: list[float | None]) -> str:
    """One character a rule: ``+`` good, ``-`` poor, ``0`` abstains."""
    return "".join("0" if v is None else "+" if v <= good else "-" if v >= poor else "0"
                   for v, (good, poor) in zip(values, RULES.values()))


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that texts with each pattern of votes (1 good, -1 poor, 0 none) are good.

    Rules are taken as independent given the truth.  A rule may miss most poor texts, but a vote
    never speaks for its opposite.
    """
    good, poor = (votes == 1).astype(float), (votes == -1).astype(float)
    posterior = 1 / (1 + np.exp(2 * poor.sum(1) - 1))
    for _ in range(rounds):
        weight, rest = counts * posterior, counts * (1 - posterior)
        right_on_good = np.clip((weight @ good + 9) / (weight @ (good + poor) + 10), 0.5, 0.999)
        right_on_poor = np.clip((rest @ poor + 5) / (rest @ (good + poor) + 10), 1.001 - right_on_good, 0.999)
        prior = (weight.sum() + 1) / (counts.sum() + 2)
        evidence = (np.log(prior / (1 - prior)) + good @ np.log(right_on_good / (1 - right_on_poor))
                    + poor @ np.log((1 - right_on_good) / right_on_poor))
        before, posterior = posterior, 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
        if np.abs(posterior - before).max(initial=0) < 1e-9:
            break
    return posterior


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, base counts, ``votes``, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    Words are parted by ASCII white space.  Base counts are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in five-word windows that occur at least twice in the text).
    ``votes`` has one character for each of :data:`RULES`.  A document is kept if it has enough
    words, does not repeat itself too much, and is good with a probability of at least a half.

    Null and empty texts have no words, so they are not kept.  Repeated rows each get a row and
    count each time.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, values = zip(*(measure(text.as_py()) for text in batch.column("text"))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([b[i] for b in base], pa.int64()) for i in range(len(counts))),
                 pa.array(map(vote, values), pa.string())], ["id", *counts, "votes"])

    kind = rows.schema["id"].dataType.simpleString()
    # Stored, as the texts would be read twice otherwise.
    judged = stored(map_batches(rows, run, f"id {kind}, {', '.join(f'{c} long' for c in counts)}, votes string"))
    # At most 3 ** len(RULES) patterns, however many documents there are.
    patterns = judged.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([["-0+".index(v) - 1 for v in p["votes"]] for p in patterns]).reshape(-1, len(RULES))
    good = label_model(votes, np.array([p["count"] for p in patterns], float))
    known = docs.sparkSession.createDataFrame(
        [(p["votes"], float(g)) for p, g in zip(patterns, good)], "votes string, quality double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (judged.join(F.broadcast(known), "votes")
            .select(F.col("id").alias(id_col), *counts, "votes", "quality", failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= 0.5)).alias("kept")))

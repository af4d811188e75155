"""Score texts by cross-entropy difference between two word-pair language models.

The target model is counted on texts known to be good, the background model on all texts.
Both predict words from the word before, and know every word and pair of the corpus.  As
their tables grow with the corpus, no process holds them whole: texts are kept in parts,
each part lists its distinct words and pairs, and gets back how often the corpus has them.
A pair that is in every text is so sent once for each part.  A text's score is the mean,
over its words, of the target's loss less the background's.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches
from trendline.llm.repeats import _batch, _bucket, _by_bucket, _packed, _rows, _unpacked, pack
from trendline.llm.shingles import _word_hashes, mixed
from trendline.session import stored

# Weight of single words, in observations, when the word before is rarely seen, and share of
# the more general model in the chance of a single word.
BACK_OFF, GENERAL = 5.0, 0.1
# Up to so many target ids are broadcast (about 20 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Words and pairs of so many bytes of text are added up at once.
BUCKET_BYTES = 16 << 20
# Punctuation and characters of three or more bytes in UTF-8, as Chinese ones, are words by themselves.
SINGLE = re.compile(rb"([\xE0-\xFF][\x80-\xBF]+|[!-/:-@\[-`{-\x7E])")
SPACES = bytes(b if b > 32 else 32 for b in range(256))
# Stands before the first word of a text.
BEGIN = np.uint64(0x5851F42D4C957F2D)


def words_of(part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word of a part, with ``BEGIN`` before those of each text."""
    data, ends = zstandard.decompress(part["text"]), np.cumsum([0, *part["sizes"]])
    texts = [SINGLE.sub(rb" \1 ", data[a:b].translate(SPACES)) for a, b in zip(ends, ends[1:])]
    start, word = _word_hashes(b" ".join(texts))
    text = np.searchsorted(np.cumsum([0] + [len(t) + 1 for t in texts]), start, "right") - 1
    first = np.flatnonzero(np.diff(text, prepend=-1))
    return np.insert(text, first, text[first]), np.insert(word, first, BEGIN)


def listed(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order; which words follow another; the places of all words' and these pairs' keys.

    The first key, 0, stands for the number of words.  Keys of words are odd, those of pairs even.
    """
    follows = np.flatnonzero(word != BEGIN)
    pair = mixed(word[follows - 1] * np.uint64(3) + word[follows]) & ~np.uint64(1)
    keys, place = np.unique(np.concatenate([np.zeros(1, np.uint64), word | np.uint64(1), pair]), return_inverse=True)
    return keys, follows, place[1:len(word) + 1], place[len(word) + 1:]


def _own(text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often the text of each word or pair has it."""
    _, number, count = np.unique(text * (place.max(initial=0) + 1) + place, return_inverse=True, return_counts=True)
    return count[number]


def corpus_counts(parts: DataFrame, buckets: int) -> DataFrame:
    """For each ``part`` and ``bucket``, ``background`` and ``target`` counts of its keys in the whole corpus."""
    sent = {"bucket": pa.int64(), "part": pa.int64(), **dict.fromkeys(["keys", "background", "target"], pa.binary())}
    added = {"part": pa.int64(), "bucket": pa.int64(), "background": pa.binary(), "target": pa.binary()}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            text, word = words_of(part)
            keys, follows, words, pairs = listed(word)
            good = np.array([i["is_target"] for i in part["ids"]], bool)[text]
            counts = []
            for use in (np.ones(len(word), bool), good):
                n = np.bincount(np.append(words[use], pairs[use[follows]]), minlength=len(keys))
                n[0] = use[follows].sum()
                counts.append(n.astype(np.uint32))
            yield _batch([(bucket, part["part"], _packed(keys[at]), *(_packed(n[at]) for n in counts))
                          for bucket, at in _by_bucket(_bucket(keys, buckets))], sent)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter("bucket")):
            rows = list(group)
            keys = [_unpacked(r["keys"], np.uint64) for r in rows]
            edges = np.cumsum([len(k) for k in keys])[:-1]
            place = np.unique(np.concatenate(keys), return_inverse=True)[1]
            totals = [np.split(np.bincount(place, np.concatenate([_unpacked(r[n], np.uint32) for r in rows]))
                               .astype(np.int64)[place], edges) for n in ("background", "target")]
            yield _batch([(r["part"], r["bucket"], _packed(b), _packed(t)) for r, b, t in zip(rows, *totals)], added)

    counted = map_batches(parts, count, "bucket long, part long, keys binary, background binary, target binary")
    return map_batches(counted.repartition("bucket").sortWithinPartitions("bucket"), add,
                       "part long, bucket long, background binary, target binary")


def word_losses(part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, target loss and background loss of each word, in bits.

    A text's own words are taken out of the counts, or the models would know it by heart.
    """
    text, word = words_of(part)
    _, follows, words, pairs = listed(word)
    good = np.array([i["is_target"] for i in part["ids"]], bool)[text[follows]]
    own_words, own_pairs = _own(text, words), _own(text[follows], pairs)
    length = np.bincount(text[follows], minlength=len(part["ids"]))[text[follows]]
    counts = sorted(part["counts"], key=itemgetter("bucket"))
    size = np.concatenate([_unpacked(c["background"], np.int64) for c in counts])[0]
    chance, out = 1 / max(1, size), []
    for name, own in (("background", 1), ("target", good)):
        n = np.concatenate([_unpacked(c[name], np.int64) for c in counts])
        others, seen = n[0] - own * length, n[words[follows]] - own * own_words[follows]
        chance = np.where(others > 0, (1 - GENERAL) * seen / np.maximum(1, others) + GENERAL * chance, chance)
        before = n[words[follows - 1]] - own * own_words[follows - 1]
        out.append(-np.log2((n[pairs] - own * own_pairs + BACK_OFF * chance) / (before + BACK_OFF)))
    return text[follows], out[1], out[0]


def cross_entropy_difference(docs: DataFrame, good: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_tokens``, ``target_loss``, ``background_loss``, ``score``.

    ``good`` lists the ids of the target texts.  Losses are mean bits per word, by what the
    other texts say; a lower ``score`` is more like the target.  Texts without words, null
    ones included, have no tokens and score 0.  Repeated rows each get a row.
    """
    target = good.select(F.col(id_col).alias("id"), F.lit(True).alias("is_target")).distinct()
    if target.count() <= BROADCAST_IDS:
        target = F.broadcast(target)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Stored, as the numbers of the parts must not change when a lost executor's work is redone.
    parts = stored(pack(rows.join(target, "id", "left").select(
        F.struct("id", F.coalesce("is_target", F.lit(False)).alias("is_target")).alias("id"), "text")))
    size = parts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    counts = corpus_counts(parts, max(1, -(-size // BUCKET_BYTES))).groupBy("part").agg(
        F.collect_list(F.struct("bucket", "background", "target")).alias("counts"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(_rows([batch])):
                text, *losses = word_losses(part)
                n = np.bincount(text, minlength=len(part["ids"]))
                means = [np.bincount(text, loss, len(n)) / np.maximum(1, n) for loss in losses]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten().field("id"), pa.array(n.astype(np.int64)),
                     *map(pa.array, means), pa.array(means[0] - means[1])],
                    ["id", "n_tokens", "target_loss", "background_loss", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(parts.join(counts, "part"), run, f"id {kind}, n_tokens long, target_loss double, "
                       "background_loss double, score double").withColumnRenamed("id", id_col)

"""Find licence notices in texts through a positional index of their rarest words.

Every notice is a template with a mandatory key phrase.  The index lists, for the words of
the key phrases with the highest inverse document frequency, the templates they stand in and
their places there.  A word's place in a file less its place in a template is where the
template would start, so only starts that all of a template's indexed words agree on are
left.  There the whole key phrase must stand; how much of the template stands around it is
the score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches, word_list

# Label, key phrase that must be present, and the template that holds it.
NOTICES = [
    ("cc-by", "cc by", "this work is licensed under cc by"),
    ("gpl", "general public license", "under the terms of the gnu general public license as published by the free "
     "software foundation"),
    ("reserved", "all rights reserved", "copyright all rights reserved"),
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license as published "
     "by the free software foundation"),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0 the license you may "
     "not use this file except in compliance with the license"),
    ("artistic-2.0", "artistic license 2 0", "under the terms of the artistic license 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms "
     "with or without modification are permitted provided that the following conditions are met"),
    ("bsl-1.0", "boost software license", "distributed under the boost software license version 1 0"),
    ("cc-by", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 "
     "international license"),
    ("cc-by-nc", "cc by nc", "this work is licensed under cc by nc"),
    ("cc-by-nc", "attribution noncommercial", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-nd", "cc by nd", "this work is licensed under cc by nd"),
    ("cc-by-nd", "attribution noderivatives", "licensed under a creative commons attribution noderivatives"),
    ("cc-by-sa", "cc by sa", "this work is licensed under cc by sa"),
    ("cc-by-sa", "attribution sharealike", "licensed under a creative commons attribution sharealike"),
    ("cc0", "cc0 1 0", "licensed under cc0 1 0 universal"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    ("gfdl", "free documentation license", "permission is granted to copy distribute and or modify this document under "
     "the terms of the gnu free documentation license"),
    ("gpl-2.0", "gnu general public license version 2", "under the terms of the gnu general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "under the terms of the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy "
     "modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license as published "
     "by the free software foundation"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted "
     "free of charge to any person obtaining a copy of this software and associated documentation files the software "
     "to deal in the software without restriction"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license "
     "v 2 0"),
    ("unlicense", "free and unencumbered software released into the public domain", "this is free and unencumbered "
     "software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty", "this software is provided as "
     "is without any express or implied warranty in no event will the authors be held liable for any damages arising "
     "from the use of this software"),
]
# The first three phrases are the base set that every scan reports on its own.
BASE = 3
# Words of each key phrase that the index lists.
INDEXED = 3

MATCH = "array<struct<notice:int,start:int,score:double>>"


def inverse_frequency(docs: DataFrame, text_col: str, notices=NOTICES) -> dict[bytes, float]:
    """Inverse document frequency, above 0, of every word of the templates over all documents."""
    licence_words = frozenset(w for _, _, template in notices for w in template.encode().split())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            held[b""] += batch.num_rows  # the empty word stands for the number of documents
            for text in batch.column("text"):
                held.update(licence_words.intersection(word_list(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                         ["word", "n"])

    found = map_batches(docs.select(F.col(text_col).alias("text")), run, "word binary, n long")
    # At most one row for each word of the templates.
    counts = {bytes(r["word"]): r["n"] for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: 1 + math.log((counts.get(b"", 0) + 1) / (counts.get(w, 0) + 1)) for w in licence_words}


class NoticeIndex:
    """Postings of the templates' rarest key words, and the check of the phrase around them."""

    def __init__(self, idf: dict[bytes, float], notices=NOTICES):
        self.idf = idf
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.templates, self.indexed = [], []
        for n, (_, key, template) in enumerate(notices):
            key_words, all_words = key.encode().split(), template.encode().split()
            at = next(i for i in range(len(all_words)) if all_words[i:i + len(key_words)] == key_words)
            places = sorted(range(len(key_words)), key=lambda i: -idf[key_words[i]])[:INDEXED]
            for place in places:
                self.postings[key_words[place]].append((n, place))
            self.indexed.append(len(places))
            self.templates.append((key_words, all_words, at))

    def starts(self, found: list[bytes]) -> Iterator[tuple[int, int]]:
        """Templates, and the places where all their indexed words stand as far apart as in the template."""
        present = self.postings.keys() & set(found)
        held = Counter(n for w in present for n, _ in self.postings[w])
        possible = {n for n, count in held.items() if count == self.indexed[n]}
        wanted = {w for w in present if any(n in possible for n, _ in self.postings[w])}
        if not wanted:
            return
        places = defaultdict(list)
        for i, word in enumerate(found):
            if word in wanted:
                places[word].append(i)
        agreed: dict[int, set[int]] = {}
        for word in sorted(wanted, key=lambda w: len(places[w])):
            for n, place in self.postings[word]:
                if n in possible:
                    at = agreed.get(n)
                    agreed[n] = {i - place for i in places[word] if at is None or i - place in at}
        for n in sorted(agreed):
            for start in sorted(agreed[n]):
                yield n, start

    def matches(self, found: list[bytes]) -> list[dict]:
        """Every place where a key phrase stands, with the share of its template that stands around it."""
        out = []
        for n, start in self.starts(found):
            key, template, at = self.templates[n]
            if start >= 0 and found[start:start + len(key)] == key:
                first = start - at
                here = sum(self.idf[w] for i, w in enumerate(template, first) if 0 <= i < len(found) and found[i] == w)
                out.append({"notice": n, "start": start, "score": min(1.0, here / sum(map(self.idf.get, template)))})
        return out


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words`` and ``matches`` (notice number, start, score).

    ``notice`` is the place in :data:`NOTICES`, ``start`` the first word of its key phrase
    (from 0).  All places of every phrase are reported.  Null and empty texts have no
    words and no matches; repeated rows each get a row.
    """
    idf = inverse_frequency(docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, matches {MATCH}"
    match_type = pa.list_(pa.struct([("notice", pa.int32()), ("start", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(idf)
        for batch in batches:
            counts, matches = [], []
            for text in batch.column("text"):
                found = word_list(text.as_py())
                counts.append(len(found))
                matches.append(index.matches(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(matches, match_type)],
                ["id", "n_words", "matches"])

    return map_batches(rows, run, schema).withColumnRenamed("id", id_col)


def licence_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence labels.

    Columns: the id, ``n_words``, ``n_base`` (places of the base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels``, ``labels``
    (distinct, sorted, comma-joined) and ``score`` (how much of the usual wording the best
    notice has; 0 without any).
    """
    label_of = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    base = F.filter("matches", lambda m: m["notice"] < BASE)
    starts = F.transform(base, lambda m: m["start"].cast("long"))

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(of, lambda m: F.element_at(label_of, m["notice"] + 1)))), ",")

    return scan_licences(docs, id_col, text_col).select(
        id_col, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))

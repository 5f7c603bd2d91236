"""Licence notices in texts: matching statistics against licence wordings, chained into covered spans."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashtrail.llm.automaton import SuffixAutomaton
from cashtrail.llm.tables import slices
from cashtrail.llm.words import ALNUM, split_words

#: Short phrases that name a licence wherever they stand, with their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: GNU licences: words between GNU and "Public License", version, label.
_GNU = (("General", "2", "gpl-2"), ("General", "3", "gpl-3"), ("Lesser General", "2.1", "lgpl-2.1"), ("Lesser General", "3", "lgpl-3"),
        ("Affero General", "3", "agpl-3"))
#: Creative Commons licences: terms, label.
_COMMONS = (("Attribution", "cc-by"), ("Attribution-ShareAlike", "cc-by-sa"), ("Attribution-NonCommercial", "cc-by-nc"),
            ("Attribution-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("Attribution-NoDerivatives", "cc-by-nd"),
            ("Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd"))

#: Wordings of public licences and of the notices that point to them, with their labels.
#: Words in brackets tell a licence from its relatives and must stand in the text without a gap.
WORDINGS = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
     "to permit persons to whom the Software is furnished to do so", "mit"),
    ("Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at", "apache-2"),
    ("Licensed under the [Apache License, Version 2.0]", "apache-2"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: Redistributions of source code must retain the above copyright notice", "bsd"),
    *((f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {kind} Public "
       f"License] as published by the Free Software Foundation, either [version {version} of the License]", label)
      for kind, version, label in _GNU),
    *((f"licensed under the [GNU {kind} Public License, {v}{version}]", label) for kind, version, label in _GNU for v in ("version ", "v")),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]", "mpl-2"),
    *((f"licensed under a [Creative Commons {terms} 4.0] International License", label) for terms, label in _COMMONS),
)

#: Words of the shortest match that counts towards a wording, and words that may stand between two chained matches.
MATCH, GAP = 4, 12
#: Share of a wording that must be covered.
COVER = 0.75


def chains(matches: list[tuple[int, int, dict[int, int]]], sizes: list[int]) -> tuple[dict[int, float], list[tuple[int, int, int]]]:
    """Best covered share of each item, from matches (last word, words, item -> place of its last word).

    Matches are chained while both text and item go forward and the gap in the text is small.
    Also returns the chains that cover enough of their item: (item, first word, last word).
    """
    best: dict[int, float] = {}
    enough: list[tuple[int, int, int]] = []
    open_chain: dict[int, tuple[int, int, int, int]] = {}  # item -> last word, place in the item, words covered, first word
    for last, size, places in matches:
        for item, place in places.items():
            before = open_chain.get(item)
            n, first = size, last - size + 1
            if before and last - size - before[0] <= GAP and place > before[1]:
                n, first = before[2] + min(size, place - before[1], last - before[0]), before[3]
            open_chain[item] = (last, place, n, first)
            best[item] = max(best.get(item, 0.0), min(1.0, n / sizes[item]))
            if n >= COVER * sizes[item]:
                enough.append((item, first, last))
    return best, enough


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    both = PHRASES + WORDINGS
    telling = [(i, part) for i, (t, _) in enumerate(both) for part in re.findall(r"\[(.*?)\]", t)]
    needed: dict[int, list[int]] = {}
    for number, (i, _) in enumerate(telling, len(both)):
        needed.setdefault(i, []).append(number)
    words = split_words(pa.array([t for t, _ in [*both, *((part, i) for i, part in telling)]]), ALNUM, lower=True)
    items = [words.code[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    sizes = [len(x) for x in items]
    automaton = SuffixAutomaton(items, phrases=[*range(len(PHRASES)), *range(len(both), len(items))])
    shortest = min(MATCH, *sizes)
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), ALNUM, lower=True)
            place, length, state = (x.tolist() for x in automaton.statistics(words, shortest))
            doc = words.text_of()
            rows = [{"n": 0, "at": [], "base": set(), "long": [], "telling": {}} for _ in range(part.num_rows)]
            for i, (p, m, s) in enumerate(zip(place, length, state, strict=True)):
                row = None
                for size, number in automaton.phrases[s]:
                    if size <= m and number >= len(both):
                        rows[doc[p]]["telling"].setdefault(number, []).append((p - size + 1, p))
                    elif size <= m:
                        row = rows[doc[p]]
                        row["n"] += 1
                        row["at"].append(p - size + 1 - int(words.first[doc[p]]))
                        row["base"].add(PHRASES[number][1])
                grows = i + 1 < len(place) and place[i + 1] == p + 1 and length[i + 1] == m + 1
                if m >= MATCH and not grows:
                    (row or rows[doc[p]])["long"].append((p, m, automaton.ends[s]))
            labels, score = [], []
            for row in rows:
                best, enough = chains(row["long"], sizes)
                shares = {i: x for i, x in best.items() if len(PHRASES) <= i < len(both)}
                labels.append(sorted(row["base"] | {both[i][1] for i, first, last in enough if i in shares and all(
                    any(first <= a and b <= last for a, b in row["telling"].get(k, ())) for k in needed.get(i, ()))}))
                score.append(1.0 if row["base"] else max(shares.values(), default=0.0))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array([r["n"] for r in rows], pa.int64()),
                 pa.array([min(r["at"], default=None) for r in rows], pa.int64()),
                 pa.array([max(r["at"], default=None) for r in rows], pa.int64()),
                 pa.array([sorted(r["base"]) for r in rows], pa.list_(pa.string())), pa.array(labels, pa.list_(pa.string())),
                 pa.array(score, pa.float64())],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence findings of every document (doc_id, text).

    ``n_base`` places of the short phrases with the first and last of their
    starts (words from 0), ``base_labels`` for these, ``labels`` with those of
    wordings added that are covered to three quarters or more, telling words included, and ``score``, the best
    covered share (1 with a short phrase).  Null texts have no words.
    """
    return docs.select(F.col("doc_id"), "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
        "last_word long, base_labels array<string>, labels array<string>, score double")

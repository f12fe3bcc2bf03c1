"""Licence notices in texts, found by MinHash over short windows and confirmed by their shingles.

Every window of 8 words, one at each second word, has 16 minima over its three-word shingles,
each a band of its own. Two windows with half their shingles in common share a band but for 15 cases in
a million. Windows that share a band with a template's point to the template, and the share
of its shingles that stand around the window decides. Templates of one or two shingles are looked up
by their first. Where notices overlap, the one with most shingles there counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoforge.llm.blocks import LOWER, Block, KeyTable, blocks, mix

_TERMS = "you can redistribute it and/or modify it under the terms of the"
_PUBLISHED = "as published by the Free Software Foundation, either version"
#: Creative Commons licences: short and long name of their conditions, and the words behind each version.
_CONDITIONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONS = {"4.0": "International", "3.0": "Unported"}
#: GNU licences by name, version and what the licence is called.
_GNU = [
    ("GPL", "2", "General"), ("GPL", "3", "General"), ("LGPL", "2.1", "Lesser General"), ("LGPL", "3", "Lesser General"), ("AGPL", "3", "Affero General"),
]

#: Notices by licence; several may share a name behind a number sign.
TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
    "MIT#licensed": "Licensed under the MIT License.",
    "MIT#permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL": f"This program is free software: {_TERMS} GNU General Public License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD#licensed": "Licensed under the BSD License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0#licensed": "Licensed under CC0 1.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
for _name, _version, _kind in _GNU:
    _id = f"{_name}-{_version if '.' in _version else _version + '.0'}"
    TEMPLATES[_id] = f"This work is licensed under the GNU {_kind} Public License, version {_version}."
    for _what in ("program", "library"):
        TEMPLATES[f"{_id}#{_what}"] = f"This {_what} is free software: {_TERMS} GNU {_kind} Public License {_PUBLISHED} {_version} of the License"
for _short, _long in _CONDITIONS.items():
    for _version, _where in _VERSIONS.items():
        TEMPLATES[f"CC-{_short}-{_version}"] = f"Licensed under CC {_short} {_version}."
        TEMPLATES[f"CC-{_short}-{_version}#long"] = f"This work is licensed under a Creative Commons {_long} {_version} {_where} License."
WORDS, STEP, SHINGLE, MINIMA = 8, 2, 3, 16
#: Share of a template's shingles that must stand together.
LEAST_CONTAINED = 0.8

_B = np.arange(256)
_IN_WORD = ((_B >= 48) & (_B <= 57)) | ((_B >= 97) & (_B <= 122)) | (_B >= 128)
_FACTORS = np.random.default_rng(6).integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NONE = np.uint32(2**32 - 1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, the first word of each document, and the shingle that begins at each word (0: none)."""
    data = LOWER[block.data]
    starts, ends = block.pieces(_IN_WORD[data])
    words, first = block.hashes(data, starts, ends), block.first(starts)
    keys = np.zeros(len(words), np.uint64)
    begin = np.flatnonzero(np.arange(len(words)) + SHINGLE <= np.repeat(first[1:], np.diff(first)))
    for k in range(SHINGLE):
        keys[begin] = (keys[begin] + words[begin + k]) * np.uint64(0x9E3779B97F4A7C15)
    keys[begin] = np.maximum(mix(keys[begin]), np.uint64(1))
    return starts, ends, first, keys


def _window_minima(keys: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the minima, those of the windows that begin at every second word, marked by its number."""
    short, here = (keys >> np.uint64(32)).astype(np.uint32), keys != 0
    # The six shingles of a window are three pairs.
    for k, factor in enumerate(_FACTORS):
        hashed = np.where(here, short * factor, _NONE)
        hashed = np.concatenate([hashed, np.full(len(hashed) % 2 + 4, _NONE)])
        pairs = np.minimum(hashed[::2], hashed[1::2])
        least = np.minimum(np.minimum(pairs[:-2], pairs[1:-1]), pairs[2:])[: -(-len(keys) // STEP)]
        yield np.where(least == _NONE, np.uint64(0), least.astype(np.uint64) << np.uint64(8) | np.uint64(k + 1))


class Templates:
    """Shingles and window bands of licence notices."""

    def __init__(self, texts: Mapping[str, str]):
        self.names = [name.split("#")[0] for name in texts]
        self.shingles, bands, owner, short = [], [], [], {}
        for i, text in enumerate(texts.values()):
            batch = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
            keys = _shingles(next(blocks([batch])))[3]
            self.shingles.append(np.unique(keys[keys > 0]))
            if 0 < len(self.shingles[-1]) < SHINGLE:
                short.setdefault(int(keys[0]), []).append(i)
            for shift in range(STEP):  # windows of texts begin at even words, of whatever count
                for minima in _window_minima(keys[shift:]):
                    bands.append(minima[minima > 0])
                    owner.append(np.full(len(bands[-1]), i))
        bands, owner = np.concatenate(bands), np.concatenate(owner)
        order = np.argsort(bands, kind="stable")
        bands, self.owner = bands[order], owner[order]
        keys, at = np.unique(bands, return_index=True)
        self.table, self.to = KeyTable(keys), np.append(at, len(bands))
        self.short, self.short_owner = KeyTable(np.array(list(short), np.uint64)), list(short.values())

    def find(self, keys: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, float]]:
        """(document, template, first word, last word, share of shingles) of each notice, the best place in each document."""
        row = self.short.find(keys)
        pairs = [(at, t) for at in np.flatnonzero((row >= 0) & (keys > 0)).tolist() for t in self.short_owner[row[at]]]
        for minima in _window_minima(keys):
            row = self.table.find(minima)
            for window in np.flatnonzero((row >= 0) & (minima > 0)).tolist():
                pairs.extend((window * STEP, t) for t in set(self.owner[self.to[row[window]] : self.to[row[window] + 1]].tolist()))
        found: dict[tuple[int, int, int, int], tuple[int, float, np.ndarray]] = {}
        for at, t in sorted(set(pairs)):
            wanted = self.shingles[t]
            for doc in {int(np.searchsorted(first, x, "right")) - 1 for x in (at, min(at + WORDS, len(keys)) - 1)}:
                reach = len(wanted) + WORDS
                begin, end = max(first[doc], at - reach), min(first[doc + 1], at + reach)
                places = begin + np.flatnonzero(np.isin(keys[begin:end], wanted))
                n = len(np.unique(keys[places]))
                if n and n >= LEAST_CONTAINED * len(wanted):
                    found[doc, t, int(places[0]), int(places[-1]) + SHINGLE - 1] = n, n / len(wanted), places
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        owner: dict[int, int] = {}
        for (doc, t, begin, end), (_, share, places) in sorted(found.items(), key=lambda x: (-x[1][0], -x[1][1], x[0])):
            if 2 * sum(owner.get(x, t) != t for x in places.tolist()) < len(places):
                owner.update((x, t) for x in places.tolist() if x not in owner)
                if share > best.get((doc, t), (0, 0, 0.0))[2]:
                    best[doc, t] = begin, end, share
        return [(doc, t, *place) for (doc, t), place in sorted(best.items())]


_FOUND = "doc_id bigint, licenses array<struct<license: string, begin: int, end: int, contained: double>>"


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """doc_id and licenses (name, first and last character, share of the template) for every row of docs (doc_id, text).

    Each template has one place in a document, the one that holds most of it. Null,
    empty and very short texts have none; a template needs three words.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for block in blocks(batches):
            starts, ends, first, keys = _shingles(block)
            found: list[list[dict]] = [[] for _ in range(len(block))]
            for doc, template, begin, end, share in known.find(keys, first) if len(keys) else []:
                base = block.offsets[doc]
                places = [int(np.count_nonzero((block.data[base:x] & 0xC0) != 0x80)) for x in (starts[begin], ends[end])]
                found[doc].append({"license": known.names[template], "begin": places[0], "end": places[1], "contained": share})
            kind = pa.list_(pa.struct([("license", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("contained", pa.float64())]))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id").cast(pa.int64()), pa.array(found, kind)], ["doc_id", "licenses"])

    return docs.select("doc_id", "text").mapInArrow(scan, _FOUND)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", F.array_distinct("licenses.license").alias("names"), "licenses")

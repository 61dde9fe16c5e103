"""License notice detection using an exact set-containment join between text blocks and notice templates.

A block matches a template when it contains at least a given percentage of the template's distinct words, so matching
tolerates line wrapping, punctuation and light rewording. Words are ordered by ascending corpus frequency, and only a
template's rarest words (its prefix) are used as join keys. The length and positional filters of PPJoin (Xiao et al.,
2008) then prune candidates that can't reach the required overlap, and the remaining candidates are verified.

Only the templates are broadcast, and only the frequencies of their words are collected to the driver.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import flat_map_documents, map_documents, records
from shoplake.llm.corpus import deduplicate_by_doc_id, select_utf8_texts
from shoplake.session import create_local_dataframe


class LicenseTemplate(NamedTuple):
    label: str
    text: str


# Maps each phrase that names a license to its label.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices and distinctive sentences of common licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("apache", "Apache License, Version 2.0"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution License"),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseTemplate("cc0", "CC0 Public Domain Dedication"),
    LicenseTemplate("gpl", "GNU General Public License, version"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate("reserved", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
CONTAINMENT_PERCENT = 85

# Lowercases A to Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()

_MENTIONS_SCHEMA = "n_words long, mentions array<struct<word: long, label: string>>"
_PREFIXES_SCHEMA = "token int, label string, template array<int>, needed int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, and the sorted phrase `mentions` and template `matches` of each document.

    A mention has a zero-based start offset (`word`) and a `label`; a match is a row of `match_templates`. Null and
    empty texts have neither, and long texts are scanned in full. Other columns are ignored, and empty input returns no
    rows. See `deduplicate_by_doc_id` for the handling of null and duplicate ids.
    """
    texts = select_utf8_texts(deduplicate_by_doc_id(docs))
    patterns = [
        (b" %s " % b" ".join(_words(phrase.encode())), label)
        for phrase, label in phrases.items()
    ]
    mentions = map_documents(
        texts, partial(_find_mentions, phrases=patterns), _MENTIONS_SCHEMA
    )
    match = F.struct("word", "label", "containment")
    matches = (
        _join_templates(texts, templates, percent)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(match)).alias("found"))
    )
    return (
        mentions.join(matches, "doc_id", "left")
        .withColumn("matches", F.coalesce("found", F.array()))
        .drop("found")
    )


def match_templates(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return one row per block-template pair whose containment is at least `percent` percent.

    The columns are `doc_id`, `word` (the block's start offset), `label` and `containment`. Blocks are twice as long as
    the longest template and overlap by half, so every notice is fully contained in at least one block.
    """
    return _join_templates(
        select_utf8_texts(deduplicate_by_doc_id(docs)), templates, percent
    )


def _join_templates(
    texts: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    tokenized = [(label, _words(text.encode())) for label, text in templates]
    if not 0 < percent <= 100 or not all(words for _, words in tokenized):
        raise ValueError(
            "The percentage must be from 1 to 100, and every template needs a word"
        )
    tokens = _rank_tokens_by_frequency(
        texts, {word for _, words in tokenized for word in words}
    )
    stride = max((len(words) for _, words in tokenized), default=1)
    blocks = flat_map_documents(
        texts,
        partial(_split_into_blocks, tokens=tokens, stride=stride),
        "word long, block array<int>",
    )
    prefixes = create_local_dataframe(
        texts.sparkSession,
        _iter_template_prefixes(tokenized, tokens, percent),
        _PREFIXES_SCHEMA,
    )

    probes = blocks.select("*", F.posexplode("block").alias("place", "token"))
    length_filter = F.size("block") >= F.col("needed")
    positional_filter = F.size("block") - F.col("place") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefixes), "token").filter(
        length_filter & positional_filter
    )
    return candidates.filter(_is_verified_match()).select(
        "doc_id",
        "word",
        "label",
        (F.size(_common_tokens()) / F.size("template")).alias("containment"),
    )


def _common_tokens() -> Column:
    return F.array_intersect("block", "template")


def _is_verified_match() -> Column:
    """Check the overlap. A pair can join on several tokens, so keeping only the rarest avoids a deduplication step."""
    return (F.array_min(_common_tokens()) == F.col("token")) & (
        F.size(_common_tokens()) >= F.col("needed")
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_mentions(text: bytes, phrases: Sequence[tuple[bytes, str]]) -> tuple:
    words = _words(text)
    normalized = b" %s " % b" ".join(words)
    mentions = []
    for phrase, label in phrases:
        word_index, search_start = -1, 0
        while (position := normalized.find(phrase, search_start)) >= 0:
            word_index = word_index + normalized.count(b" ", search_start, position + 1)
            search_start = position + 1
            mentions.append((word_index, label))
    return len(words), sorted(mentions)


def _rank_tokens_by_frequency(
    texts: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, int]:
    """Assign token ids to template words by ascending corpus frequency. Other words can't contribute to an overlap."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for (text,) in records(batches):
            counts.update(filter(vocabulary.__contains__, _words(text)))
        yield pa.record_batch(
            {
                "word": pa.array(counts, pa.binary()),
                "uses": pa.array(counts.values(), pa.int64()),
            }
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_words, "word binary, uses long")
        .groupBy("word")
        .sum("uses")
    )
    frequencies = {bytes(word): total for word, total in totals.collect()}
    return {
        word: token
        for token, word in enumerate(
            sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))
        )
    }


def _iter_template_prefixes(
    templates: Sequence[tuple[str, list]], tokens: Mapping[bytes, int], percent: int
) -> Iterator[tuple]:
    for label, words in templates:
        template = sorted({tokens[word] for word in words})
        min_overlap = (len(template) * percent + 99) // 100
        for token in template[: len(template) - min_overlap + 1]:
            yield token, label, template, min_overlap


def _split_into_blocks(text: bytes, tokens: Mapping[bytes, int], stride: int) -> tuple:
    """Return the starting word offset and sorted distinct token ids of each block that contains a template word."""
    words = _words(text)
    token_ids = np.fromiter(map(tokens.get, words, repeat(-1)), np.int64, len(words))
    positions = np.flatnonzero(token_ids >= 0)
    last_block = max(0, (len(words) - 1) // stride - 1)
    block_ids = np.clip(positions // stride - [[0], [1]], 0, last_block)
    blocks, members = np.divmod(
        np.unique(block_ids * len(tokens) + token_ids[positions], return_counts=True)[
            0
        ],
        len(tokens),
    )
    block_starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    members, bounds = members.tolist(), [*block_starts.tolist(), len(blocks)]
    return blocks[block_starts] * stride, [
        members[start:end] for start, end in zip(bounds[:-1], bounds[1:], strict=True)
    ]

"""Finds licence notices in texts and names their family.

Neighbouring lines and sentences of a paragraph that resemble notices are
joined, without line breaks and comment marks, and classified as one passage.
A logistic regression over words and word pairs, trained on notices of each
family, on notices of licences outside all families and on ordinary sentences,
gives the probability of each family and of "unknown". It is calibrated on rows
held out from training, among them licences that the judging model never saw.
A prediction counts only if the passage also resembles one of the family's
notices in what tells them from those of other families.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text

UNKNOWN = "unknown"
#: Least probability of a family, and least share of word pairs found in one of its notices.
PROBABILITY, RESEMBLANCE = 0.6, 0.5
RESULT = "array<struct<family: string, start: bigint, end: bigint, probability: double, resemblance: double>>"

#: Customary notices by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "lgpl": (
        "Released under the GNU Lesser General Public License, version 3.",
        "Released under the LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "agpl": (
        "Released under the GNU Affero General Public License, version 3.",
        "Released under the AGPL, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "public-domain": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0.",
    ),
}
#: Notices of licences that belong to none of the families.
OTHER_LICENCES = (
    "Licensed under the European Union Public Licence, version 1.2.", "Released under the zlib License.",
    "Released under the Artistic License 2.0.", "Licensed under the Common Development and Distribution License 1.0.",
    "This work is licensed under the GNU Free Documentation License, version 1.3.",
    "Released under the terms of the Python Software Foundation License.", "SPDX-License-Identifier: Zlib",
    "Licensed under the Open Database License 1.0.", "Distributed under the terms of the PostgreSQL License.",
)
#: Sentences that share words with notices but are none.
ORDINARY = (
    "She renewed her driving license in June.", "The license was revoked after two warnings.",
    "The general public was not allowed to enter the building.", "This work is the best of the exhibition.",
    "The new version was released under great pressure.", "He studied at MIT before he moved to Boston.",
    "The terms of the agreement are under discussion.", "Public transport is free of charge on Sundays.",
    "An Apache helicopter landed near the village.", "You may not use this entrance after ten.",
    "The software was published by a small foundation.", "Creative people share what they know.",
    "Permission is needed to fish in this lake.", "All rights of the tenants are respected.",
    "The bar lost its liquor license.", "Copies of the file can be found in the office.",
    "The following conditions are met by few schools.", "This program starts at eight and ends at noon.",
    "It is the law of the land.", "They are as they were and they will be with us for long.",
)

_WORD = re.compile(r"[^\W_]+")
#: Blanks and comment marks before a line's text.
_MARGIN = re.compile(r"(?:[^\S\n]|[#*/;%>|]|--|<!--)*+")
_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|$)", re.MULTILINE)


def grams(sentence: str) -> list[str]:
    """Words in lower case, with numbers as 0, and pairs of neighbours."""
    words = ["0" if w.isdigit() else w for w in _WORD.findall(sentence.lower())]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


@dataclass(frozen=True)
class LicenceModel:
    """Weights of each family by word or pair, relative to ``unknown``."""

    families: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    start: tuple[float, ...]
    pairs: dict[str, tuple[frozenset[str], ...]]
    #: Slope and offset that turn the lead of all families over ``unknown`` into log-odds.
    calibration: tuple[float, float]


def _variants(notice: str) -> Iterator[str]:
    yield notice
    words = notice.split()
    if len(words) > 8:
        yield " ".join(words[: len(words) * 2 // 3])
        yield " ".join(words[len(words) // 3 :])


def _regression(features: np.ndarray, labels: np.ndarray, notices: np.ndarray, classes: int, steps: int = 400) -> np.ndarray:
    """Weights (feature, class) of a logistic regression with a small penalty.

    Notices are few, so all of them together count as much as the ordinary sentences.
    """
    wanted = np.eye(classes)[labels]
    share = np.where(notices, 0.5 / max(1, notices.sum()), 0.5 / max(1, (~notices).sum()))[:, None]
    weights = before = np.zeros((features.shape[1], classes))
    for step in range(1, steps + 1):
        ahead = weights + (step - 1) / (step + 2) * (weights - before)
        scores = features @ ahead
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = features.T @ (share * (chance - wanted)) + 1e-4 * ahead
        weights, before = ahead - 0.2 * slope, weights
    return weights


def _calibrated(
    features: np.ndarray, labels: np.ndarray, notices: np.ndarray, groups: np.ndarray, classes: int, folds: int = 3
) -> tuple[float, float]:
    """Slope and offset of the log-odds of a family's notice, from rows that the judging model hasn't seen.

    Rows of one group, such as the parts of a notice, are held out together.
    """
    lead = np.empty(len(labels))
    for fold in range(folds):
        out = groups % folds == fold
        scores = features[out] @ _regression(features[~out], labels[~out], notices[~out], classes)
        lead[out] = np.logaddexp.reduce(scores[:, 1:], axis=1) - scores[:, 0]
    known = labels > 0
    # Targets a little inside 0 and 1 keep the slope finite where the classes don't overlap.
    target = np.where(known, (known.sum() + 1) / (known.sum() + 2), 1 / ((~known).sum() + 2))
    inputs, fit = np.stack([lead, np.ones(len(lead))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, inputs.T @ (chance - target)), -1, 1)
    return float(fit[0]), float(fit[1])


def train(docs: DataFrame, text: str = "text", sentences: int = 3000) -> LicenceModel:
    """Learn from ``NOTICES`` and, as the unknown class, ``OTHER_LICENCES``,
    ``ORDINARY`` and at most ``sentences`` different opening lines of ``docs``,
    300 characters each, that mention no licence. Hashes choose the lines, so
    the same documents always give the same model."""
    first_line = F.substring_index(F.col(text), "\n", 1)
    plain = (
        docs.select(F.substring(first_line, 1, 300).alias("sentence"))
        .where("sentence != '' AND NOT lower(sentence) RLIKE 'licen|copyright|permission|public domain|redistribut'")
        .distinct()
        .orderBy(F.xxhash64("sentence"), "sentence")
        .limit(sentences)
        .collect()
    )
    return fit([r[0] for r in plain])


def fit(plain: list[str]) -> LicenceModel:
    """The model, with ``plain`` as ordinary sentences beside the built-in ones."""
    families = (UNKNOWN, *NOTICES)
    # The notices of each family are dealt over the held-out parts in turn.
    known, groups = [], []
    for family, notices in NOTICES.items():
        for k, notice in enumerate(notices):
            for variant in _variants(notice):
                known.append((variant, families.index(family)))
                groups.append(k)
    known += [(notice, 0) for notice in OTHER_LICENCES]
    groups += range(len(OTHER_LICENCES))
    rows = [*known, *((s, 0) for s in (*ORDINARY, *plain))]
    place = {g: k for k, g in enumerate(dict.fromkeys(g for v, _ in known for g in grams(v)))}
    features = np.zeros((len(rows), len(place) + 1))
    features[:, -1] = 1.0
    for k, (sentence, _) in enumerate(rows):
        features[k, [place[g] for g in grams(sentence) if g in place]] = 1.0
    labels = np.array([label for _, label in rows])
    notices = np.arange(len(rows)) < len(known)
    calibration = _calibrated(features, labels, notices, np.array([*groups, *range(len(rows) - len(groups))]), len(families))
    weights = _regression(features, labels, notices, len(families))
    weights -= weights[:, :1]
    return LicenceModel(
        families,
        {g: tuple(weights[k].tolist()) for g, k in place.items()},
        tuple(weights[-1].tolist()),
        {f: tuple(frozenset(g for g in grams(n) if " " in g) for n in notices) for f, notices in NOTICES.items()},
        calibration,
    )


def _finder(model: LicenceModel, probability: float, resemblance: float) -> Callable[[str | None], list[dict]]:
    notices = [known for of_family in model.pairs.values() for known in of_family]
    holders: dict[str, list[int]] = {}
    for k, known in enumerate(notices):
        for pair in known:
            holders.setdefault(pair, []).append(k)
    every_pair = frozenset(holders)
    # A word pair that many families use says little about which one it is.
    users = Counter(pair for of_family in model.pairs.values() for pair in frozenset().union(*of_family))

    def weight(pairs: set[str] | frozenset[str]) -> float:
        return sum(1 / users[pair] if pair in users else 1.0 for pair in sorted(pairs))

    slope, offset = model.calibration

    def resembles(own: list[str]) -> bool:
        if every_pair.isdisjoint(own):
            return False
        pairs = {g for g in own if " " in g}
        shared = Counter(k for g in pairs if g in holders for k in holders[g])
        return any(n >= resemblance * min(len(pairs), len(notices[k])) for k, n in shared.items())

    def judge(text: str, pieces: list[tuple[int, int]]) -> dict | None:
        """The notice that the pieces make together, if they do."""
        own = set(grams(" ".join(text[a:b] for a, b in pieces)))
        scores = list(model.start)
        for g in own:
            if g in model.weights:
                scores = [a + b for a, b in zip(scores, model.weights[g], strict=True)]
        top = max(range(1, len(scores)), key=scores.__getitem__)
        among = sum(math.exp(s - scores[top]) for s in scores[1:])
        lead = scores[top] + math.log(among) - scores[0]
        sure = 1 / (1 + math.exp(-max(-500.0, slope * lead + offset))) / among
        if sure < probability:
            return None
        pairs = {g for g in own if " " in g}
        if not pairs:
            return None
        alike = max(weight(pairs & known) / min(weight(pairs), weight(known)) for known in model.pairs[model.families[top]])
        if alike < resemblance:
            return None
        return {"family": model.families[top], "start": pieces[0][0], "end": pieces[-1][1], "probability": sure, "resemblance": alike}

    def notices_in(text: str, pieces: list[tuple[int, int]]) -> Iterator[dict]:
        """One notice for each family in turn; pieces that name none go with the next, or else the last."""
        alone = [judge(text, [piece]) for piece in pieces]
        parts: list[tuple[str | None, int]] = []
        begin = 0
        for k, found in enumerate(alone):
            if found and (not parts or parts[-1][0] != found["family"]):
                parts.append((found["family"], begin))
            # What follows a finished sentence may open another notice.
            if found or text[pieces[k][1] - 1] in ".!?":
                begin = k + 1
        parts = [(family, k if at else 0) for at, (family, k) in enumerate(parts)] or [(None, 0)]
        for (_, a), b in zip(parts, [*(k for _, k in parts[1:]), len(pieces)], strict=True):
            if whole := judge(text, pieces[a:b]):
                yield whole
            else:
                yield from filter(None, alone[a:b])

    def find(text: str | None) -> list[dict]:
        text, found, run = text or "", [], []
        for m in _SENTENCE.finditer(text):
            own = grams(m[0])
            if resembles(own) or (run and len(own) == 1 and own[0] in model.weights):
                start = _MARGIN.match(text, m.start()).end()
                if run and text.count("\n", run[-1][1], start) > 1:
                    found += notices_in(text, run)
                    run = []
                run.append((start, m.end()))
            elif run:
                found += notices_in(text, run)
                run = []
        return [*found, *notices_in(text, run)] if run else found

    return find


def find_licences(
    docs: DataFrame,
    model: LicenceModel,
    text: str = "text",
    output: str = "licences",
    probability: float = PROBABILITY,
    resemblance: float = RESEMBLANCE,
) -> DataFrame:
    """Add ``output``: the licence notices in each row's whole text, as
    array(struct(family, start, end, probability, resemblance)) in order, in
    code points. It is empty for a null text. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    find = per_text(lambda: _finder(shared.value, probability, resemblance), RESULT)
    return docs.withColumn(output, find(F.col(text)))

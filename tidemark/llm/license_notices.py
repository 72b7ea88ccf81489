"""Licence notice templates, used to verify findings and to generate labelled training paragraphs."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

UNKNOWN_FAMILY = "unknown"

# Licence names as they appear in notices, keyed by family.
_LICENSE_NAMES = {
    "MIT": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "BSD": [
        "the BSD License",
        "a BSD-style license",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
    ],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "MPL": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["the GNU Lesser General Public License", "the LGPL", "LGPL-2.1"],
    "AGPL": ["the GNU Affero General Public License", "the AGPL", "AGPL-3.0"],
    "CC-BY": [
        "a Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
        "CC BY 3.0",
    ],
    "CC-BY-SA": [
        "the Creative Commons Attribution-ShareAlike License",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ],
    "CC-BY-NC": [
        "a Creative Commons Attribution-NonCommercial License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ],
    "CC-BY-ND": [
        "a Creative Commons Attribution-NoDerivatives License",
        "CC BY-ND 4.0",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "the Unlicense"],
}

# Licence grant statements, with a placeholder for the licence name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Standard clauses from the licence texts, which identify a family without a grant statement naming it.
_LICENSE_CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "Apache": [
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements."
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "GPL": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "LGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "AGPL": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
}

# Hard negatives, all labelled unknown: other phrases that fit a grant template, and ordinary sentences that share
# vocabulary with notices.
_OTHER_LICENSE_NAMES = (
    "the Eclipse Public License, version 2.0",
    "the Artistic License",
    "the Open Government Licence v3.0",
    "a commercial license",
    "the gaming act",
    "pressure",
)
_NEGATIVE_EXAMPLES = (
    "She studied at MIT and later renewed her driving license.",
    "The Apache server was upgraded to version 2.0 last night.",
    "All seats are reserved for the general public.",
    "Human rights belong to all, and no part of this is new.",
    "The gnu is a large antelope that is not available in this zoo.",
    "The commons were the source of much creative work.",
    "He was released on bail under the terms of the agreement.",
    "Please cc me by 4 o'clock with a copy of this file.",
    "Permission was granted to use the hall free of charge.",
    "This domain is for sale, with or without the software on it.",
    "The lesser of two evils is still subject to international law.",
    "Mozilla released a new version of its browser to the public.",
)

# Boilerplate that often accompanies a notice, regardless of family.
_BOILERPLATE_SENTENCES = (
    "Copyright (c) 2020 The Authors.",
    "See the LICENSE file for details.",
    "Version 2.0.",
    "Version 3.",
)


def notice_templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every notice template."""
    grant_notices = [
        (family, grant.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for grant in _GRANT_TEMPLATES
    ]
    return grant_notices + [
        (family, clause)
        for family, clauses in _LICENSE_CLAUSES.items()
        for clause in clauses
    ]


def generate_training_paragraphs(
    per_family: int = 120, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate synthetic (family, paragraph) training examples.

    Positives are templates with optional surrounding text. Each is paired with a negative labelled ``UNKNOWN_FAMILY``.
    """
    rng = random.Random(seed)
    templates = notice_templates()
    template_words = [word for _, template in templates for word in template.split()]
    negatives = [
        *(
            grant.format(name)
            for name in _OTHER_LICENSE_NAMES
            for grant in _GRANT_TEMPLATES
        ),
        *_NEGATIVE_EXAMPLES,
        *_BOILERPLATE_SENTENCES,
        "",
    ]
    common_words = [
        word
        for sentence in _NEGATIVE_EXAMPLES
        for word in sentence.split()
        if len(word) <= 4 and word.islower()
    ]

    def add_noise(notice: str) -> str:
        filler = " ".join(rng.choices(common_words, k=rng.randrange(40)))
        prefix, suffix = (
            rng.choice(
                [
                    "",
                    "",
                    filler,
                    *rng.choices(_NEGATIVE_EXAMPLES + _BOILERPLATE_SENTENCES, k=2),
                ]
            )
            for _ in range(2)
        )
        return f"{prefix} {notice} {suffix}".strip()

    def generate_examples(family: str) -> Iterator[tuple[str, str]]:
        notices = [
            template for name, template in templates if name == family
        ] + 6 * _LICENSE_CLAUSES.get(family, [])
        for notice in itertools.islice(itertools.cycle(notices), per_family):
            # "All rights reserved" often precedes an open licence, in which case the licence determines the label.
            yield family, add_noise(
                f"All rights reserved. {notice}" if rng.random() < 0.1 else notice
            )
            random_text = " ".join(rng.choices(template_words, k=rng.randrange(12)))
            yield UNKNOWN_FAMILY, add_noise(
                rng.choice([random_text, *rng.choices(negatives, k=3)])
            )

    return [
        example
        for family in {**_LICENSE_NAMES, **_LICENSE_CLAUSES}
        for example in generate_examples(family)
    ]

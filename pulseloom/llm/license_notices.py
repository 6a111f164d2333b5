"""License notice templates for verifying detections and generating training examples."""

import random
from collections.abc import Iterator, Sequence

UNKNOWN, NO_LICENSE = "unknown", "none"

# Phrases that introduce a license name in a notice.
NOTICE_TEMPLATES = (
    "under {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is available under {}",
    "Use of this source code is governed by {}",
    "License: {}",
)
# Maps each license family to its SPDX identifiers, followed by the names used in notices.
LICENSE_NAMES = {
    "MIT": ("MIT", "the MIT License", "an MIT-style license"),
    "ISC": ("ISC", "the ISC License"),
    "BSD": (
        "BSD-2-Clause BSD-3-Clause",
        "the BSD License",
        "the BSD 3-Clause License",
        "a BSD-style license",
    ),
    "Apache": (
        "Apache-2.0",
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    "MPL": (
        "MPL-2.0",
        "the Mozilla Public License",
        "the Mozilla Public License, v. 2.0",
    ),
    "GPL": (
        "GPL-2.0 GPL-3.0 GPLv2 GPLv3",
        "the GNU GPL",
        "the GNU General Public License",
        "the GNU General Public License, version 3",
    ),
    "LGPL": (
        "LGPL-2.1 LGPL-3.0",
        "the GNU LGPL",
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
    ),
    "AGPL": (
        "AGPL-3.0",
        "the GNU AGPL",
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
    ),
    "CC-BY": (
        "CC-BY-3.0 CC-BY-4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC-BY-SA CC-BY-SA-4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC-BY-ND": (
        "CC-BY-ND CC-BY-ND-4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC-BY-NC CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "public-domain": (
        "CC0-1.0 Unlicense",
        "the Unlicense",
        "the CC0 Public Domain Dedication",
    ),
    "proprietary": ("LicenseRef-Proprietary", "a proprietary license"),
}
# Excerpts from the published license texts and their standard headers.
LICENSE_EXCERPTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "Apache": ("http://www.apache.org/licenses/LICENSE-2.0",),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
    ),
}
# Sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "She studied at MIT before she joined the company",
    "The Apache web server answers on this port",
    "He lost his driving license last year",
    "The bar is licensed to sell wine",
    "All tables are reserved for the evening",
    "The court defended the rights of all citizens",
    "The library is open to the general public",
    "The film was released under a new title",
    "The cat slept under the table",
    "This work is about the use of source code in teaching",
    "Version 2.0 of this project is available now",
    "GNU tools and BSD systems are distributed with the software",
    "The Mozilla browser shows the domain of a public page",
    "The terms of the treaty were governed by custom",
    "Permission to build is granted by the council, free of charge",
    "A creative speech was made in the House of Commons",
)
FAMILIES = tuple(LICENSE_NAMES)


def templates(family: str) -> list[str]:
    """Return all notice variants for a license family."""
    identifiers, *names = LICENSE_NAMES[family]
    return [
        *(
            phrase.format(name)
            for phrase in NOTICE_TEMPLATES
            for name in (*identifiers.split(), *names)
        ),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in identifiers.split()
        ),
        *LICENSE_EXCERPTS.get(family, ()),
    ]


def generate_labelled_paragraphs(
    background: Sequence[str], per_class: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, label) training examples.

    Notices appear alone or surrounded by `background` text. The background paragraphs and hard
    negatives are labelled `NO_LICENSE`. `UNKNOWN` examples are notices with a made-up license name.
    """
    rng = random.Random(seed)
    negatives = [*background, *HARD_NEGATIVES * (per_class // 10 + 1)]
    words = " ".join(rng.sample(negatives, len(negatives))).split()

    def sample_words(max_words: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, max_words)])

    def add_context(text: str) -> str:
        before, after = (
            sample_words(30) if rng.random() < 0.5 else "" for _ in range(2)
        )
        return f"{before} {text} {after}"

    for family in FAMILIES:
        notices = [*templates(family), *LICENSE_EXCERPTS.get(family, ()) * 3]
        yield from (
            (add_context(notices[n % len(notices)]), family) for n in range(per_class)
        )
    for _ in range(2 * per_class):
        name = f"the {sample_words(2)} {rng.choice(['', 'Public', 'Software'])} License"
        version = rng.choice(["", "", ", Version 2.0", ", version 3", " 4.0"])
        yield add_context(rng.choice(NOTICE_TEMPLATES).format(name + version)), UNKNOWN
    for paragraph in negatives:
        yield paragraph, NO_LICENSE
    for _ in range(4 * per_class):
        yield add_context(rng.choice(HARD_NEGATIVES)), NO_LICENSE

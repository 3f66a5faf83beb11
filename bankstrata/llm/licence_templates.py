"""Templates for the supported licence families, and synthetic training data for the licence classifier."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

UNKNOWN = "unknown"

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The common names of each licence family, and the opening words of its standard notice.
TEMPLATES = {
    "MIT": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "BSD License",
        "BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "GPL": (
        "GNU GPL",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        "GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "GNU LGPL",
        "GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "GNU AGPL",
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
        "GNU Affero General Public License as published by the Free Software Foundation",
    ),
    **{
        f"CC-{code}": (
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"Creative Commons {name} 4.0 International License",
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "Tous droits réservés",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced without written permission",
    ),
}

# Boilerplate that surrounds a notice without identifying the licence.
NOTICE_PREFIXES = (
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
    "Distributed under the terms of the",
    "Text is available under a",
    "This program is free software: you can redistribute it and/or modify it under the terms of the",
    "Copyright (c) the authors.",
    "Copyright (c) the authors. All rights reserved. Licensed under the",
)
NOTICE_SUFFIXES = (
    "See the LICENSE file for details.",
    "You may not use this file except in compliance with the License.",
    "or (at your option) any later version.",
    "Additional terms may apply.",
)

# Sentences that share vocabulary with licence notices but are not notices.
HARD_NEGATIVES = (
    "She studied at MIT and renewed her driving license there.",
    "The Apache web server was released in version 2.0.",
    "The museum is open to the general public free of charge.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "All seats are reserved, and all passengers have the same rights.",
    "The House of Commons heard a creative proposal on international terms.",
    "Mozilla published a public version of its software.",
    "You need a license and written permission to work in this domain.",
    "Send a copy by mail and cc the authors.",
    "The foundation is dedicated to the redistribution of land.",
    "Version 3.0 runs on BSD and version 4.0 does not.",
)


def generate_labelled_paragraphs(
    templates: Mapping[str, Sequence[str]], per_family: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate (family, paragraph) training pairs.

    The positive examples are the templates plus `per_family` augmented notices for each family. They are followed by
    an equal number of negative examples labelled unknown.
    """
    rng = random.Random(seed)

    def drop_random_words(text: str) -> str:
        words = text.split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() > 0.1)

    def maybe_sample(phrases: Sequence[str]) -> str:
        return drop_random_words(rng.choice(phrases)) if rng.random() < 0.55 else ""

    notices = [
        (
            family,
            f"{maybe_sample(NOTICE_PREFIXES)} {variants[i % len(variants)]}. {maybe_sample(NOTICE_SUFFIXES)}",
        )
        for family, variants in templates.items()
        for i in range(per_family)
    ]
    notices += [
        (family, variant)
        for family, variants in templates.items()
        for variant in variants
    ]
    vocabulary = sorted(
        {
            word
            for _, paragraph in notices
            for word in paragraph.replace("-", " ").split()
        }
    )
    negative_samplers = (
        lambda: drop_random_words(rng.choice(HARD_NEGATIVES)),
        lambda: f"{rng.choice(NOTICE_PREFIXES[:-1])} house rules. {maybe_sample(NOTICE_SUFFIXES)}",
        lambda: " so ".join(
            rng.sample(vocabulary, rng.randint(1, min(12, len(vocabulary))))
        ),
    )
    return notices + [(UNKNOWN, rng.choice(negative_samplers)()) for _ in notices]

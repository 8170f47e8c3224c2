"""License templates and synthetic paragraphs: license notices, hard negatives and unrelated text."""

from bankfolio.llm.starter.prose import TextGenerator

# Common license names, keyed by license family.
_LICENSE_NAMES = {
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache-2.0"),
    "MIT": ("the MIT License", "the MIT licence", "MIT"),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ),
    "ISC": ("the ISC License", "ISC"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL",
        "GPLv3",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "GFDL": ("the GNU Free Documentation License", "GFDL-1.3"),
    "CC-BY": ("a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    "CC-BY-SA": ("a Creative Commons Attribution-ShareAlike License", "CC-BY-SA-4.0"),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives License",
        "CC-BY-ND-4.0",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial License",
        "CC-BY-NC-4.0",
        "CC-BY-NC-SA-4.0",
        "CC-BY-NC-ND-4.0",
    ),
    "Public-Domain": ("the Unlicense", "CC0-1.0"),
}
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "Published under the terms of {}.",
)
# Excerpts from published license texts and standard notices.
_NOTICE_TEXTS = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    **{
        family: (
            f"You can redistribute it and/or modify it under the terms of {_LICENSE_NAMES[family][0]} as "
            "published by the Free Software Foundation.",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License, Version 1.3 or any later version published by the "
        "Free Software Foundation.",
        "You can redistribute it and/or modify it under the terms of the GNU Free Documentation "
        "License as published by the Free Software Foundation.",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}
_SUBJECTS = (
    "",
    "",
    "This work is ",
    "This project is ",
    "The code is ",
    "Copyright (c) 2019. ",
)
_VERSIONS = (
    "",
    "",
    "",
    " Version 2.",
    " Version 3 or later.",
    " See LICENSE for details.",
)
_HARD_NEGATIVES = (
    "She studied at MIT and later moved to the coast.",
    "The Apache web server was restarted under heavy load.",
    "You need a driving license to rent a car.",
    "The general public was not admitted.",
    "All seats are reserved, and human rights were discussed.",
    "The prisoner was released under supervision.",
    "The bar is licensed under local law.",
    "Power is distributed under the terms of the treaty.",
    "We compared {} with several other licenses.",
    "What does {} mean for a small company?",
    "Version 2.0 is available under the downloads tab.",
    "Permission is granted to leave early, free of charge.",
)


def templates() -> list[tuple[str, str]]:
    """Return a (family, notice) pair for every template that confirms a license family."""
    notices = [
        (family, text) for family, texts in _NOTICE_TEXTS.items() for text in texts
    ]
    for family, names in _LICENSE_NAMES.items():
        notices += [
            (family, grant.format(name)) for name in names for grant in _GRANT_TEMPLATES
        ]
        notices += [
            (family, f"SPDX-License-Identifier: {n}") for n in names if " " not in n
        ]
    return notices


def labelled_paragraphs(
    num_examples: int = 6000, seed: int = 0
) -> list[tuple[str, str | None]]:
    """Generate `num_examples` (text, license family) pairs; the family is None for negatives."""
    gen, notices = TextGenerator(seed), templates()
    standard_notices = [
        notice for notice in notices if notice[1] in _NOTICE_TEXTS.get(notice[0], ())
    ]
    names = [name for family_names in _LICENSE_NAMES.values() for name in family_names]

    def generate_example() -> tuple[str, str | None]:
        family, text = None, gen.sentences(4)
        if gen.chance(0.5):
            family, notice = gen.choice(
                standard_notices if gen.chance(0.25) else notices
            )
            words = notice.split()
            if len(words) > 12 and gen.chance(0.5):
                words[gen.randrange(len(words))] = gen.words(0, 2)
            text = gen.choice(_SUBJECTS) + " ".join(words) + gen.choice(_VERSIONS)
        elif gen.chance(0.4):
            text = gen.choice(_HARD_NEGATIVES).format(gen.choice(names))
        if gen.chance(0.3):
            text = f"{gen.sentences(gen.choice((3, 30)))} {text} {gen.sentences(3)}"
        return text, family

    return [generate_example() for _ in range(num_examples)]

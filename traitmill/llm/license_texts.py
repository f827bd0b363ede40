"""Training texts and reference templates for the licence classifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

UNKNOWN = "unknown"

# Common names and identifiers for each licence family.
NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache Software License",
        "the Apache License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "BSD-2-Clause",
        "the BSD License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License", "ISC"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "the Mozilla Public License",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "GPL-2.0",
        "GPLv3",
        "GPL",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "LGPL-2.1",
        "LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License, version 3",
        "the GNU Affero General Public License",
        "AGPL",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "Public-Domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
}

# Characteristic sentences from each family's standard notice.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Format strings for statements that declare a licence by name.
STATEMENTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {}; see the LICENSE file for details.",
    "Use of this source code is governed by {}.",
    "You may copy and share this text according to {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Prefixes that do not change the family of a statement or notice. The copyright holders are fictional.
OPENINGS = (
    "",
    "Copyright (c) 2019 The Example Authors. ",
    "Copyright 2021 Example Inc. All rights reserved. ",
    "This file is part of the project. ",
    "© 2008 Example Press Ltd. ",
)

# Negative examples: terms outside the known families, and sentences that only resemble licence text.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the GNU Free Documentation License",
    "the Open Database License",
    "a separate agreement",
    "the laws of the state",
    "supervision",
)
HARD_NEGATIVES = (
    "She studied physics at MIT and now works there.",
    "The MIT campus is open to the general public.",
    "An Apache helicopter was released for service.",
    "Restart the Apache server after you modify the file.",
    "Version 2.0 of the software was released under great pressure.",
    "The gnu is a large antelope.",
    "Bring a copy of your driving license.",
    "The restaurant is licensed to sell wine to the public.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "The commons were a creative place to work.",
    "The reply was sent by mail with a cc to the authors.",
    "Permission to land was granted free of charge.",
    "The program runs on BSD and other systems.",
    "Register a public domain name for the project.",
    "The library is free and open to any person.",
    "Smoking is strictly prohibited.",
    "The talks were confidential.",
)


def templates() -> Iterator[tuple[str, str]]:
    """Yield the ``(family, template)`` pairs used to confirm predictions."""
    for texts_by_family in (NAMES, NOTICES):
        for family, texts in texts_by_family.items():
            yield from (
                (family, text.removeprefix("the ").removeprefix("a ")) for text in texts
            )


def labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Generate ``(family, text)`` training examples from licence statements, augmented notices and hard negatives."""
    labelled_names = [
        (family, name)
        for family, names in (NAMES | {UNKNOWN: OTHER_LICENSE_NAMES}).items()
        for name in names
    ]
    examples = [
        (family, statement.format(name))
        for (family, name), statement in product(labelled_names, STATEMENTS)
    ]
    examples += [(family, name) for family, name in labelled_names if "License" in name]
    for family, texts in (NOTICES | {UNKNOWN: HARD_NEGATIVES}).items():
        examples += [
            (family, variant) for text in texts for variant in _augment_text(text)
        ]
    return (
        (family, opening + text)
        for family, text in examples
        for opening in OPENINGS
        if _is_compatible_opening(family, opening)
    )


def _augment_text(text: str) -> Iterator[str]:
    """Yield the text and six variants that drop every sixth word. Texts under 10 words are repeated unchanged."""
    words = text.split()
    yield text
    for offset in range(6):
        yield " ".join(
            word for i, word in enumerate(words) if i % 6 != offset or len(words) < 10
        )


def _is_compatible_opening(family: str, opening: str) -> bool:
    """Reject "rights reserved" openings for ``unknown``: without a known licence, they make the text proprietary."""
    return family != UNKNOWN or "rights reserved" not in opening

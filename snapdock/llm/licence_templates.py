"""Training data for the licence classifier: family names, standard notices and hard negatives."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """``names`` complete a grant such as "Released under ...". ``marks`` are exact phrases that identify the family on
    their own. ``notices`` are sentences from the licence text, which may match with a few words changed.
    """

    names: tuple[str, ...]
    marks: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _build_gnu_family(acronym: str, *variants: str) -> LicenceFamily:
    titles = (f"GNU {variant} General Public License" for variant in variants)
    return LicenceFamily(
        (
            *titles,
            *(
                f"{prefix}{acronym}{version}"
                for prefix in ("", "GNU ")
                for version in ("", "v2", "v3")
            ),
        )
    )


def _build_creative_commons_family(**spellings: tuple[str, ...]) -> LicenceFamily:
    codes = [code.replace("_", "-") for code in spellings]
    titles = (
        f"Creative Commons Attribution {spelling}"
        for variants in spellings.values()
        for spelling in variants
    )
    versioned_names = (
        f"CC {code} {version}"
        for code in codes
        for version in ("2.0", "2.5", "3.0", "4.0")
    )
    urls = (f"creativecommons.org/licenses/{code}" for code in codes)
    return LicenceFamily(
        (*(f"CC {code}" for code in codes), *titles), (*versioned_names, *urls)
    )


# Common names of public licences and sentences from their official notices.
FAMILIES = {
    "mit": LicenceFamily(
        ("MIT License", "MIT", "Expat License"),
        ("MIT licensed",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "bsd": LicenceFamily(
        (
            "BSD License",
            "BSD 3-Clause",
            "BSD 2-Clause",
            "3-Clause BSD",
            "2-Clause BSD",
            "BSD-style license",
        ),
        ("BSD licensed",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License", "ISC"),
        notices=(
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "apache": LicenceFamily(
        ("Apache License", "Apache 2.0", "Apache Software License"),
        ("apache.org/licenses/LICENSE",),
        (
            "Licensed to the Apache Software Foundation under one or more contributor license agreements",
        ),
    ),
    "mpl": LicenceFamily(("Mozilla Public License", "MPL")),
    "gpl": _build_gnu_family("GPL", ""),
    "lgpl": _build_gnu_family("LGPL", "Lesser", "Library"),
    "agpl": _build_gnu_family("AGPL", "Affero"),
    "cc-by": _build_creative_commons_family(BY=("",)),
    "cc-by-sa": _build_creative_commons_family(BY_SA=("ShareAlike", "Share Alike")),
    "cc-by-nd": _build_creative_commons_family(BY_ND=("NoDerivatives", "NoDerivs")),
    "cc-by-nc": _build_creative_commons_family(
        BY_NC=("NonCommercial", "Non-Commercial"),
        BY_NC_SA=("NonCommercial-ShareAlike",),
        BY_NC_ND=("NonCommercial-NoDerivatives",),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "released into the public domain",
            "is dedicated to the public domain",
            "work is in the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        ),
        (
            "No part of this publication may be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

# Public licences that belong to none of the families.
OTHER_LICENCE_NAMES = (
    "GNU Free Documentation License",
    "Eclipse Public License",
    "European Union Public License",
    "Common Development and Distribution License",
    "Boost Software License",
    "SIL Open Font License",
    "Academic Free License",
)

# Phrases that introduce a licence grant, filler words allowed before the licence name, and negations of a grant.
GRANT_PHRASES = (
    "under",
    "covered by",
    "governed by",
    "subject to",
    "license",
    "identifier",
)
FILLER_WORDS = "the a an either both terms conditions and of version".split()
NEGATIONS = ("not", "never", "no longer", "neither", "nor", "isn't", "aren't", "wasn't")

# Words allowed after the name in a licence title, in addition to numbers.
TITLE_WORDS = """
    version license universal international http https www apache org licenses january february march april may june
    july august september october november december
""".split()

# Templates for common licence declarations.
STATEMENT_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This project is available under the {}",
    "Text is published under {} unless otherwise noted",
    "Use of this source code is governed by the {}",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "This Source Code Form is subject to the terms of the {}",
    "Licensed under the {}; you may not use this file except in compliance with the License",
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation",
)
VERSIONS = (
    "",
    "",
    "1.0",
    "2.0",
    "3.0",
    "4.0 International",
    "Version 2.0",
    "version 3",
    "version 2 or later",
)

# Synthetic templates that mention a licence without granting it.
MENTION_TEMPLATES = (
    "This project is not licensed under the {}",
    "It was never released under the {}",
    "The code is no longer available under the {}",
    "These files are not distributed under the {}",
    "We compared the {} with several others",
    "Is the {} compatible with ours?",
    "A court has ruled on the {}",
    "Choose a free license such as the {}",
    "Critics say that the {} is hard to read",
    "Use the {} instead if you prefer",
)

# Synthetic sentences that use licence vocabulary or name another licence, but belong to none of the families.
HARD_NEGATIVES = (
    "She renewed her driver's license last week",
    "The restaurant is licensed to sell wine",
    "A fishing license is required under state law",
    "Researchers at MIT released a new study",
    "Er kam mit dem Zug",
    "The Apache helicopter was released from service",
    "Install the Apache web server, version 2",
    "The general public was not told",
    "A gnu is a large antelope",
    "All seats are reserved for members",
    "Human rights are for all",
    "The House of Commons debated creative industries",
    "Please cc me on the reply by Friday",
    "Mozilla released a public beta",
    "The domain name is public",
    "This software is free to try",
    "You may not use this entrance without permission",
    "Licensed under the Example Community License",
    "This work is licensed under a custom agreement",
    "Released under the terms of the settlement",
    "Distributed under a commercial license, version 2.0",
)

# Words too common to be useful as unigram features. They are only used in bigrams.
STOP_WORDS = frozenset("""
    a all an and any are as at be by for from her in into is it may me more no not of on one or s she that the this to
    was with you er dem los 0 1 2 3 4
    """.split())

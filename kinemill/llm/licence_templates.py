"""Name and clause templates used to identify licence families."""

from itertools import product
from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's templates. Matching ignores case, punctuation and version values."""

    # Matched exactly. Short names are ambiguous, as they also have unrelated meanings.
    names: tuple[str, ...] = ()
    short_names: tuple[str, ...] = ()
    # Fuzzy-matched sentences that state the licence without naming it.
    clauses: tuple[str, ...] = ()
    # Phrases unique to the full licence text, and the other families that text cites.
    signatures: tuple[str, ...] = ()
    cites: tuple[str, ...] = ()


# Long forms of the Creative Commons licence elements.
_CC_ELEMENTS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}


def _standard_names(short_name: str) -> tuple[str, ...]:
    templates = (
        "{} License",
        "{} licensed",
        "{}-style license",
        "opensource.org/licenses/{}",
    )
    return tuple(template.format(short_name) for template in templates)


def _gnu_names(acronym: str, *qualifiers: str) -> tuple[str, ...]:
    templates = (
        "GNU {} General Public License",
        "{} General Public License",
        "GNU {} Public License",
    )
    templates += "{} GNU General Public License", "GNU {} GPL", "{} GPL"
    long_names = (
        template.format(qualifier) for template in templates for qualifier in qualifiers
    )
    return (
        acronym,
        f"GNU {acronym}",
        f"{acronym}v3",
        f"gnu.org/licenses/{acronym}",
        *long_names,
    )


def _creative_commons_names(*codes: str) -> tuple[str, ...]:
    names = []
    for code in codes:
        names += [f"CC {code} 4.0", f"CC {code} 2.5", f"CC {code} license"]
        names += [f"Creative Commons {code}", f"creativecommons.org/licenses/{code}"]
        for long_name in map(
            "-".join, product(*map(_CC_ELEMENTS.get, code.split("-")))
        ):
            names += [
                f"Creative Commons {long_name}",
                f"CC {long_name}",
                f"{long_name} 4.0 International",
            ]
            names += [long_name, f"CC {code}"] if "-" in code else []
    return tuple(dict.fromkeys(names))


FAMILIES = {
    "MIT": LicenceFamily(
        names=(*_standard_names("MIT"), "Expat License", "MIT/X11"),
        short_names=("MIT", "Expat"),
        clauses=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
        ),
    ),
    "Apache": LicenceFamily(
        names=(
            *_standard_names("Apache"),
            *(
                "Apache Software License",
                "Apache-2.0",
                "Apache 2 License",
                "apache.org/licenses",
            ),
            "License: Apache",
        ),
        short_names=("Apache 2", "Apache v2", "Apache version 2", "ASL 2.0"),
        clauses=("Licensed to the Apache Software Foundation (ASF) under one or more",),
    ),
    "BSD": LicenceFamily(
        names=(
            *_standard_names("BSD"),
            "BSD 3-Clause",
            "3-Clause BSD",
            "FreeBSD License",
            "0BSD",
        ),
        short_names=("BSD", "New BSD", "Simplified BSD"),
        clauses=(
            "Redistribution and use in source and binary forms, with or without modification",
        ),
    ),
    "ISC": LicenceFamily(
        names=_standard_names("ISC"),
        short_names=("ISC",),
        clauses=(
            "Permission to use, copy, modify, and/or distribute this software for any purpose",
        ),
    ),
    "GPL": LicenceFamily(
        names=_gnu_names("GPL", ""),
        signatures=(
            "The General Public License applies to the Free Software Foundation's",
            "This General Public License applies to most of the Free Software",
            "This License refers to version 3 of the GNU General Public License",
        ),
        cites=("LGPL", "AGPL"),
    ),
    "LGPL": LicenceFamily(
        names=_gnu_names("LGPL", "Lesser", "Library"),
        signatures=(
            "This license, the Library General Public License, applies to some",
            "This license, the Lesser General Public License, applies to some",
            "this License refers to version 3 of the GNU Lesser General Public License",
        ),
        cites=("GPL",),
    ),
    "AGPL": LicenceFamily(
        names=_gnu_names("AGPL", "Affero"),
        signatures=(
            "This License refers to version 3 of the GNU Affero General Public License",
        ),
        cites=("GPL",),
    ),
    "GFDL": LicenceFamily(
        names=(
            "GNU Free Documentation License",
            "GFDL",
            "GNU FDL",
            "gnu.org/licenses/fdl",
        ),
        signatures=("The purpose of this License is to make a manual, textbook",),
        cites=("GPL", "CC-BY-SA"),
    ),
    "MPL": LicenceFamily(
        names=(
            *_standard_names("MPL"),
            "Mozilla Public License",
            "MPL-2.0",
            "mozilla.org/MPL",
        ),
        short_names=("MPL",),
        signatures=("Secondary License means either",),
        cites=("GPL", "LGPL", "AGPL"),
    ),
    "EPL": LicenceFamily(
        names=("Eclipse Public License", "EPL-2.0", "eclipse.org/legal/epl"),
        short_names=("EPL",),
    ),
    "CC-BY": LicenceFamily(names=_creative_commons_names("BY"), short_names=("CC BY",)),
    "CC-BY-SA": LicenceFamily(names=_creative_commons_names("BY-SA")),
    "CC-BY-ND": LicenceFamily(names=_creative_commons_names("BY-ND")),
    "CC-BY-NC": LicenceFamily(
        names=_creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
    "public-domain": LicenceFamily(
        names=(
            *(
                "CC0",
                "CC0 1.0 Universal",
                "Creative Commons Zero",
                "Public Domain Dedication",
            ),
            *("Public Domain Mark", "creativecommons.org/publicdomain", "Unlicense"),
        ),
        short_names=("public domain",),
        clauses=(
            "dedicated to the public domain",
            "released into the public domain",
            "placed in the public domain",
            "This work is in the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        names=(
            "All rights reserved",
            "proprietary and confidential",
            "License: Proprietary",
        ),
        clauses=(
            "No part of this publication may be reproduced",
            "may not be reproduced without prior written permission",
            "Unauthorized copying of this file is strictly prohibited",
        ),
    ),
}

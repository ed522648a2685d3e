"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised text: lowercase words and numbers without punctuation. A space matches
any whitespace, including line breaks, and " ... " is a wildcard for the middle of a long sentence. Licences are named
by SPDX identifier, without the version suffix when a notice specifies no version.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

_LICENSE = "licen[sc]e"
_VERSION = "(?:version |v |v)?"

# Matches the start of a grant sentence, up to the licence name.
GRANT_PATTERN = (
    rf"(?:spdx {_LICENSE} identifier|{_LICENSE}"
    r"|(?:(?:this|these|the|all) (?:\w+ ){1,3}(?:is|are) |it is )?"
    r"(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available) under"
    r"|(?:\w+ ){1,3}is free software you can redistribute it and or modify it under"
    r"|this source code form is subject to) (?:the terms of )?(?:the |an? )?"
)


def _build_gnu_patterns(
    family: str, title_prefix: str, versions: list[str]
) -> dict[str, str]:
    name = f"(?:gnu )?(?:{title_prefix}general public {_LICENSE}|{family.lower()})"
    patterns = {}
    for version in versions:
        number = version.replace(".0", "(?: 0)?").replace(".", " ")
        versioned = f"{name}(?: as published by the free software foundation)?(?: either)?(?: )?{_VERSION}{number}"
        patterns[f"{family}-{version}-or-later"] = (
            f"{versioned}(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later"
        )
        patterns[f"{family}-{version}-only"] = versioned
    return {**patterns, family: name}


def _build_creative_commons_patterns() -> dict[str, str]:
    terms = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non(?: )?commercial)",
        "ND": r"(?:nd|no(?: )?deriv\w+(?: works)?)",
        "SA": "(?:sa|share(?: )?alike)",
    }
    patterns = {}
    for variant in ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY"):
        name = " ".join(
            ["(?:cc|creative commons)", *(terms[term] for term in variant.split("-"))]
        )
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            patterns[f"CC-{variant}-{version}"] = (
                f"{name} (?:{_LICENSE} )?{_VERSION}{version.replace('.', ' ')}"
            )
        patterns[f"CC-{variant}"] = name
    return patterns


# Licence names as they appear in a grant. The first match wins, so each name must precede any that is a prefix of it.
NAME_PATTERNS = {
    "Apache-2.0": f"apache (?:software )?(?:{_LICENSE} )?{_VERSION}2",
    "Apache": f"apache (?:software )?{_LICENSE}",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-4-Clause": "(?:bsd 4 clause|4 clause bsd|original bsd)",
    "BSD": f"bsd (?:style )?{_LICENSE}",
    "BSL-1.0": f"(?:bsl 1 0|boost software {_LICENSE})",
    "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
    "EPL-2.0": f"(?:epl|eclipse public {_LICENSE}) {_VERSION}2",
    "ISC": "isc",
    "MIT": "mit",
    "MPL-2.0": f"(?:mpl|mozilla public {_LICENSE}) {_VERSION}2",
    "Unlicense": "unlicense",
    **_build_gnu_patterns("AGPL", "affero ", ["3.0"]),
    **_build_gnu_patterns("GPL", "", ["3.0", "2.0"]),
    **_build_gnu_patterns("LGPL", "(?:lesser|library) ", ["3.0", "2.1", "2.0"]),
    **_build_creative_commons_patterns(),
}

# Sentences from licence texts and notices that do not name a licence.
SENTENCE_PATTERNS = {
    "reserved": r"(?:copyright[^\n]{1,200}?)?all rights reserved",
    "dedication": r"this \w+ (?:is|has been) (?:hereby )?(?:in|placed in|dedicated to|released into) the public domain",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining ... the following conditions",
    "mit_notice": "the above copyright notice and this permission notice ... substantial portions of the software",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any ... appear in all copies",
    "isc_warranty": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms ... the following conditions are met",
    "bsd_source": "redistributions of source code must retain ... the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce ... provided with the distribution",
    "bsd_advertising": "all advertising materials mentioning features or use ... the following acknowledge?ment",
    "bsd_endorsement": "(?:neither )?the names? of ... be used to endorse or promote ... prior written permission",
    "apache_terms": f"you may not use this file except in compliance with the {_LICENSE}",
    "gnu_warranty": r"(?:\w+ ){1,3}is distributed in the hope that it will be useful but without any warranty",
}

# Rules are applied in order, and each consumes the sentences it matches. Any grant that names a licence then counts as
# a single-sentence rule. BSD texts usually begin with "all rights reserved", so the BSD rules consume that too.
_BSD_RULES = [
    (
        "BSD-4-Clause",
        ["bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"],
    ),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
]
RULES = [
    *[(name, ["reserved", *sentences]) for name, sentences in _BSD_RULES],
    *_BSD_RULES,
    ("MIT", ["mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant", "isc_warranty"]),
    ("Unlicense", ["unencumbered"]),
    (PUBLIC_DOMAIN, ["dedication"]),
    (ALL_RIGHTS_RESERVED, ["reserved"]),
]

# Maps each category to a pattern for its licence identifiers, ordered from most to least restrictive.
CATEGORY_PATTERNS = {
    "proprietary": ALL_RIGHTS_RESERVED,
    "restricted": "CC-BY-N[CD]",
    "copyleft": "GPL|MPL|EPL|CC-BY-SA",
    "permissive": "Apache|BSD|BSL|ISC|MIT|CC-BY",
    "public_domain": f"CC0|Unlicense|{PUBLIC_DOMAIN}",
}

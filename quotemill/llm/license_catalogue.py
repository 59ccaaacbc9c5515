"""Catalogue of known licence sentences, and the rules that identify a licence from a sequence of them."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of sentences that identifies a licence.

    `sentences` holds space-separated sentence ids in their required order. A `?` suffix marks an id as optional.
    If `alone` is set, the rule applies only to documents that contain no other known sentence.
    """

    license: str
    sentences: str
    alone: bool = False


@dataclass(frozen=True)
class LicenseCatalogue:
    """The wordings for each sentence id, the matching rules (most specific first), and each licence's category.

    `titles` lists the ids that match only as standalone sentences, because their words also occur in other sentences.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[LicenseRule]
    categories: Mapping[str, str]
    titles: Collection[str] = ()


UNKNOWN = "unknown"
# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    UNKNOWN,
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Maps each SPDX identifier to its category, followed by the aliases used in licence notices.
_LICENSES = {
    "CC0-1.0": ("public-domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "Zlib": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": (
        "permissive",
        'Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "PSF-2.0": ("permissive", "Python Software Foundation License Version 2"),
    "Artistic-1.0-Perl": ("weak-copyleft", "Artistic License"),
    "MPL-1.1": ("weak-copyleft", "Mozilla Public License 1.1"),
    "MPL-2.0": ("weak-copyleft", "Mozilla Public License 2.0"),
    "EPL-2.0": ("weak-copyleft", "Eclipse Public License 2.0"),
}

# The GNU licences: abbreviation, title, versions and category.
_GNU = (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0"), "copyleft"),
    ("LGPL", "Library General Public License", ("2.0",), "weak-copyleft"),
    ("LGPL", "Lesser General Public License", ("2.1", "3.0"), "weak-copyleft"),
    ("AGPL", "Affero General Public License", ("3.0",), "copyleft"),
    ("GFDL", "Free Documentation License", ("1.2", "1.3"), "copyleft"),
)

# The Creative Commons licences: abbreviation, title and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Sentences from the official licence texts and standard headers.
_WORDINGS = {
    "rights-reserved": "All rights reserved",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
    "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare "
    "Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative "
    "Works in Source or Object form",
    "asf-contribution": "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
    "agreements",
    "asf-grant": 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not '
    "use this file except in compliance with the License",
    "artistic-preamble": "The intent of this document is to state the conditions under which a Package may be copied, "
    "such that the Copyright Holder maintains some semblance of artistic control over the development of the package, "
    "while giving the users of the package the right to use and distribute the Package in a more-or-less customary "
    "fashion, plus the right to make reasonable modifications",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-dedication": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
    "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "zlib-origin": "The origin of this software must not be misrepresented; you must not claim that you wrote the "
    "original software",
    "zlib-altered": "Altered source versions must be plainly marked as such, and must not be misrepresented as being "
    "the original software",
    "zlib-notice": "This notice may not be removed or altered from any source distribution",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
    'the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
    "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
    "third-parties to whom the Software is furnished to do so, all subject to the following",
    "epl-preamble": 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement")',
    "cc-preamble": "The work (as defined below) is provided under the terms of this Creative Commons Public License "
    '("CCPL" or "License")',
}

# The title lines of full licence texts.
_TITLES = {
    "title-EPL-2.0": "Eclipse Public License - v 2.0",
    "title-GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "title-GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "title-GPL-1.0": "GNU General Public License Version 1, February 1989",
    "title-GPL-2.0": "GNU General Public License Version 2, June 1991",
    "title-GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "title-LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "title-LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "title-LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "title-AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "title-MPL-1.1": "Mozilla Public License Version 1.1",
    "title-MPL-2.0": "Mozilla Public License Version 2.0",
    "title-PSF-2.0": "Python Software Foundation License Version 2",
    "title-CC": "Creative Commons Legal Code",
    "title-CC0-1.0": "CC0 1.0 Universal",
}

_APACHE_TITLES = [
    f"Apache License Version 2.0, January 2004{url}"
    for url in (
        "",
        " http://www.apache.org/licenses/",
        " https://www.apache.org/licenses/",
    )
]

# The first sentence of the GNU licences' standard header.
_GNU_HEADER = (
    "This {subject} is free software; you can redistribute it and/or modify it under the terms of the GNU {title} as "
    "published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
    "later version"
)
# Common variants of that header without the "any later version" clause.
_GNU_ONLY_HEADERS = [
    "This {subject} is free software; you can redistribute it and/or modify it under the terms of "
    + terms
    for terms in (
        "the GNU {title} version {version} as published by the Free Software Foundation",
        "the GNU {title} as published by the Free Software Foundation; version {version} of the License",
        "the GNU {title} as published by the Free Software Foundation, version {version}",
        "version {version} of the GNU {title} as published by the Free Software Foundation",
    )
]

_EPL_HEADERS = [
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    f"which {availability} at {scheme}://www.eclipse.org/legal/{page}"
    for availability in (
        "is available",
        "accompanies this distribution, and is available",
    )
    for scheme in ("https", "http")
    for page in ("epl-2.0", "epl-v20.html")
]

_CC_ACCEPTANCE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
    'of this Creative Commons {title} 4.0 International Public License ("Public License")'
)

_TEXT_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement?",
    ),
    LicenseRule("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement"),
    LicenseRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("MIT", "mit-grant mit-condition"),
    LicenseRule("ISC", "isc-grant"),
    LicenseRule("Apache-2.0", "asf-contribution? asf-grant"),
    LicenseRule("Apache-2.0", "title-Apache-2.0"),
    LicenseRule("Apache-2.0", "apache-grant"),
    LicenseRule("Artistic-1.0-Perl", "artistic-preamble"),
    LicenseRule("PSF-2.0", "title-PSF-2.0"),
    LicenseRule("MPL-1.1", "title-MPL-1.1"),
    LicenseRule("MPL-2.0", "title-MPL-2.0"),
    LicenseRule("MPL-2.0", "mpl-header"),
    LicenseRule("Unlicense", "unlicense-dedication"),
    LicenseRule("Zlib", "zlib-grant zlib-origin zlib-altered zlib-notice"),
    LicenseRule("BSL-1.0", "boost-grant"),
    LicenseRule("EPL-2.0", "title-EPL-2.0 epl-preamble"),
    LicenseRule("EPL-2.0", "epl-header"),
    LicenseRule("CC0-1.0", "title-CC title-CC0-1.0"),
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def build_standard_catalogue() -> LicenseCatalogue:
    """Build the default catalogue from the texts and headers above, plus a one-line notice per licence id and alias."""
    licenses = dict(_LICENSES)
    sentences = {
        sentence_id: [wording] for sentence_id, wording in (_WORDINGS | _TITLES).items()
    }
    sentences |= {"epl-header": _EPL_HEADERS, "title-Apache-2.0": _APACHE_TITLES}
    # "All rights reserved" implies proprietary only on its own. Alongside a grant, it is part of the copyright line.
    rules = [
        LicenseRule(ALL_RIGHTS_RESERVED, "rights-reserved", alone=True),
        *_TEXT_RULES,
    ]

    for abbrev, title, versions, category in _GNU:
        for version in versions:
            aliases = [
                f"{name} {version}"
                for name in (abbrev, f"GNU {abbrev}", f"GNU {title}")
            ]
            only_id = f"{abbrev}-{version}-only"
            or_later_id = f"{abbrev}-{version}-or-later"
            licenses[only_id] = (category, *aliases)
            licenses[or_later_id] = (
                category,
                *(f"{name} or later" for name in aliases),
            )
            headers = [
                _GNU_HEADER.format(subject=s, title=title, version=version)
                for s in ("program", "library")
            ]
            sentences[f"header-{or_later_id}"] = headers
            rules.append(LicenseRule(or_later_id, f"header-{or_later_id}"))
            sentences[f"header-{only_id}"] = [
                header.format(subject=subject, title=title, version=version)
                for header in _GNU_ONLY_HEADERS
                for subject in ("program", "library", "code", "file")
            ]
            rules += [
                LicenseRule(only_id, f"header-{only_id}"),
                LicenseRule(only_id, f"title-{abbrev}-{version}"),
            ]
    for abbrev, title, category in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            licenses[f"CC-{abbrev}-{version}"] = (
                category,
                f"Creative Commons {title} {version}",
            )
        v3_id = f"CC-{abbrev}-3.0"
        v4_id = f"CC-{abbrev}-4.0"
        v3_title = f"{title.replace('NoDerivatives', 'NoDerivs')} 3.0 Unported"
        licenses[v3_id] += (f"Creative Commons {v3_title}",)
        sentences |= {
            f"title-{v3_id}": [v3_title],
            f"acceptance-{v4_id}": [_CC_ACCEPTANCE.format(title=title)],
        }
        rules += [
            LicenseRule(v3_id, f"title-{v3_id} cc-preamble?"),
            LicenseRule(v4_id, f"acceptance-{v4_id}"),
        ]
    for license, (_, *aliases) in licenses.items():
        sentences[f"notice-{license}"] = [
            f"Licensed under {name}" for name in (license, *aliases)
        ]
        rules.append(LicenseRule(license, f"notice-{license}"))

    categories = {license: category for license, (category, *_) in licenses.items()}
    categories |= {"BSD-4-Clause": "permissive", ALL_RIGHTS_RESERVED: "proprietary"}
    return LicenseCatalogue(
        sentences,
        rules,
        categories,
        {name for name in sentences if name.startswith("title-")},
    )

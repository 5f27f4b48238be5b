"""Licence text and notice templates for licence detection, labelled by SPDX identifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

UNKNOWN, RESERVED = "unknown", "reserved"
# Licence categories, from least to most restrictive. Unknown terms grant no rights until reviewed.
TERMS_BY_STRICTNESS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    UNKNOWN,
    RESERVED,
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a licence text, without variable fields such as names, years and addresses.

    `names` holds key phrases that distinguish the licence from its other versions and derivatives.
    A similar text is identified as this licence if it contains one of them, or if none are listed.
    """

    license: str
    terms: str
    text: str
    names: tuple[str, ...] = ()


# Licences whose full text is in `license_texts`, as (identifier, terms, *key phrases).
FULL_TEXTS = (
    ("Apache-2.0", "permissive", "Apache License Version 2.0", "2.0, January 2004"),
    ("Artistic-1.0-Perl", "copyleft", "Aggregation of this Package", "undump"),
    ("CC0-1.0", "public-domain", "CC0 1.0", "1.0 Universal"),
    (
        "GFDL-1.2",
        "copyleft",
        "Free Documentation License Version 1.2",
        "1.2, November 2002",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "Free Documentation License Version 1.3",
        "1.3, 3 November 2008",
    ),
    ("GPL-1.0", "copyleft", "GNU General Public License Version 1", "1, February 1989"),
    (
        "GPL-2.0",
        "copyleft",
        "GNU General Public License Version 2",
        "2 June 1991 Copyright C 1989",
    ),
    ("GPL-3.0", "copyleft", "GNU General Public License Version 3", "3, 29 June 2007"),
    (
        "LGPL-2.0",
        "copyleft",
        "Library General Public License Version 2",
        "It is numbered 2",
    ),
    (
        "LGPL-2.1",
        "copyleft",
        "Lesser General Public License Version 2.1",
        "2.1, February 1999",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "Lesser General Public License Version 3",
        "3, 29 June 2007",
    ),
    ("MPL-1.1", "copyleft", "Mozilla Public License Version 1.1"),
    (
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License Version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
)
# Matches the boundary between the terms and the "how to apply" appendix, which copies often omit.
_APPENDIX = re.compile(
    r"(?<=END OF TERMS AND CONDITIONS)|^(?:ADDENDUM:|(?i:Exhibit A -))", re.M
)

# The published text of common licences and the headers their stewards recommend.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by the"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
{naming} of the License, or (at your option) any later version."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the
terms of the GNU Free Documentation License, Version {version} or any later version published by the
Free Software Foundation"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def published_text(identifier: str) -> str:
    """Read the full text of a licence listed in `FULL_TEXTS`."""
    return (
        files(__package__)
        .joinpath("license_texts", f"{identifier}.txt")
        .read_text("utf-8")
    )


def _build_notice_templates(
    identifier: str, terms: str, *aliases: str, lead: str = ""
) -> Iterator[LicenseTemplate]:
    """Build one template per alias, consisting of just the `lead` prefix and the alias."""
    return (
        LicenseTemplate(identifier, terms, f"{lead} {alias}", (alias,))
        for alias in aliases
    )


def _build_license_templates() -> Iterator[LicenseTemplate]:
    for identifier, terms, *key_phrases in FULL_TEXTS:
        text = published_text(identifier)
        for variant in dict.fromkeys([text, _APPENDIX.split(text)[0]]):
            yield LicenseTemplate(identifier, terms, variant, tuple(key_phrases))

    three_clauses = f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    fourth_clause = BSD_THIRD_CLAUSE.replace("3", "4")
    four_clauses = f"{BSD_TWO_CLAUSES} {BSD_ADVERTISING_CLAUSE} {fourth_clause}"
    for identifier, text, *key_phrases in (
        ("MIT", MIT, "permission notice shall be included", "substantial portions"),
        ("ISC", ISC, "granted, provided that", "notice appear in all copies"),
        (
            "BSD-2-Clause",
            BSD_TWO_CLAUSES,
            "must reproduce the above",
            "other materials provided",
        ),
        ("BSD-3-Clause", three_clauses, "endorse or promote", "specific prior written"),
        (
            "BSD-4-Clause",
            four_clauses,
            "advertising materials",
            "following acknowledgement",
        ),
    ):
        yield LicenseTemplate(identifier, "permissive", text, tuple(key_phrases))
        yield from _build_notice_templates(
            identifier, "permissive", f"{identifier} License"
        )

    apache_aliases = (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    )
    yield LicenseTemplate(
        "Apache-2.0",
        "permissive",
        APACHE_HEADER,
        (apache_aliases[0], "licenses/LICENSE-2.0"),
    )
    yield from _build_notice_templates("Apache-2.0", "permissive", *apache_aliases)
    mozilla_aliases = (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    )
    yield LicenseTemplate(
        "MPL-2.0", "copyleft", MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)
    )
    yield from _build_notice_templates(
        "MPL-2.0", "copyleft", *mozilla_aliases, lead="under the"
    )
    yield LicenseTemplate("Unlicense", "public-domain", UNLICENSE)
    yield from _build_notice_templates("CC0-1.0", "public-domain", "CC0 1.0")

    for identifier, name, version in GNU_LICENSES:
        key_phrase = f"{name} as published by the Free Software Foundation, either version {version}"
        yield LicenseTemplate(
            identifier, "copyleft", GNU_HEADER.format(naming=key_phrase), (key_phrase,)
        )
        aliases = (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"{name} v{float(version)}",
        )
        yield from _build_notice_templates(
            identifier, "copyleft", *dict.fromkeys(aliases), lead="under the"
        )
    for version in ("1.2", "1.3"):
        key_phrase = f"Documentation License, Version {version}"
        header = GFDL_HEADER.format(version=version)
        yield LicenseTemplate(f"GFDL-{version}", "copyleft", header, (key_phrase,))

    for code, name, terms in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            full_name = (
                name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            )
            aliases = f"CC {code} {version}", f"Creative Commons {full_name} {version}"
            yield from _build_notice_templates(f"CC-{code}-{version}", terms, *aliases)


def _build_catalogue() -> Iterator[LicenseTemplate]:
    templates = list(_build_license_templates())
    yield from templates
    for identifier, terms in {
        template.license: template.terms for template in templates
    }.items():
        yield from _build_notice_templates(
            identifier, terms, identifier, lead="SPDX-License-Identifier:"
        )
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved"
    )


TEMPLATES = tuple(_build_catalogue())

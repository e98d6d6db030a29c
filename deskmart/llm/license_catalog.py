"""Built-in catalog of license texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# A one-line notice consists of a subject, a verb and a name: "This work is" "licensed under" "the MIT License".
_SUBJECTS = (
    "",
    *(
        f"This {noun} is"
        for noun in "work file code project software library document content".split()
    ),
)
_VERBS = tuple(
    f"{verb} under{terms}"
    for verb in ("licensed", "released", "distributed", "available")
    for terms in ("", " the terms of")
)
DECLARATION_PREFIXES = [
    "SPDX-License-Identifier:",
    "License:",
    *(f"{subject} {verb}" for subject in _SUBJECTS for verb in _VERBS),
]

_GNU_VERSIONS = {"": ("2.0", "3.0"), "Lesser": ("2.1", "3.0"), "Affero": ("3.0",)}
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Alternative names for each license, in addition to its SPDX identifier.
_LICENSE_ALIASES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["Simplified BSD", "2-Clause BSD"],
    "BSD-3-Clause": ["New BSD", "3-Clause BSD"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# Standard texts of the short licenses and standard file headers of the long ones.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Digests of the canonicalized official texts of the long licenses. If canonicalization changes,
# regenerate them by running `known_digests` on a folder containing those texts.
_FULL_TEXT_DIGESTS = {
    "Apache-2.0": "fd5d6d938001cfad28b118f35f01297f5dc6e06db4ccfa32c30ad0e99e1312af",
    "Artistic-1.0-Perl": "b980176e8c208b53440558c35369cd64bd2f23e6dbbc5d83c710e66126ceae1f",
    "CC0-1.0": "a6ac0cd8575baa18666d481b2e5fa74295bb3b6e18445180946d988b630029bb",
    "GFDL-1.2-only": "14597581afa29cc3c02810a5f95300c0d62b3896f5fd12e3f0b1815185a24a8a",
    "GFDL-1.3-only": "2d781243b51ad34fb9fa88ec7ce438d666c722fa4ac76e305fbdbe0e0e6cf552",
    "GPL-1.0-only": "466385c6a8d65aac864a5d93d2d1893e3d85912830a66926c77ebaed39bc0cba",
    "GPL-2.0-only": "5da18bdcf779a9dc2ac348b6981842d83ad41ad9af26f3aa43367ee26db769fd",
    "GPL-3.0-only": "41f457aec3a7cf1031b9765033859d46aec76dce977cc376684b3f2e06333317",
    "LGPL-2.0-only": "eab070980b65f390dcb4ef03f535ee796f772f53180289569efb9f435680860f",
    "LGPL-2.1-only": "95dd2590d779913cc1a7cb45aafb0fa5f46e7a746753b2e1b27eae411f3343fd",
    "LGPL-3.0-only": "9bb597367fc7ae66dcefbe5bf07c600e1e61573603b2e65e901357fe3998768d",
    "MPL-1.1": "0270d6f1b1da6e68816e920fc764fb5b6a0ef94e3936966bc0b3bd12e0612397",
    "MPL-2.0": "6fb1479cddb0114815d1588b193ddf38410f431cf26fda3d675fc6e5c040e2c9",
}

# Digests of the same texts truncated after "END OF TERMS AND CONDITIONS", without the "how to apply" appendix.
_TERMS_DIGESTS = {
    "Apache-2.0": "15dfe50f8f0725982ebd17ea68b5244a8e5ebe1b8d91a088cf0a98773d0720b2",
    "GPL-1.0-only": "4283891da12a6011eb5383ffaff6b7766e67b0c9f38816d3dca446611a4c62c6",
    "GPL-2.0-only": "9f2a595a326cc1f0561121822ce19324d437d3cbe3618308fbdeeeaee1d80984",
    "GPL-3.0-only": "8e77f483aa6991f4a7f6b7b592aafa3976c9ad3b8db9c268fdf3c65be2f1e590",
    "LGPL-2.0-only": "1cfaaae87c2c97d48bed8c115cb35922e7c6b2ebedf139169b56a66c0086c38d",
    "LGPL-2.1-only": "af33aa23b9a75af262bf96c3f299af52681d0213a9573e966422284e25f56d15",
}


def license_digests() -> list[tuple[str, str]]:
    """Return (license id, digest) pairs for the full-text and terms-only variants of the long licenses."""
    return [*_FULL_TEXT_DIGESTS.items(), *_TERMS_DIGESTS.items()]


def license_names() -> Iterator[tuple[str, str]]:
    """Yield (license id, name) pairs for every alias, with and without an article and the word "License"."""
    names = {
        license_id: [license_id, *aliases]
        for license_id, aliases in _LICENSE_ALIASES.items()
    }
    for license_id, name, version in _gnu_licenses():
        names[f"{license_id}-only"] = [
            f"{license_id}-only",
            license_id,
            f"GNU {license_id}",
            f"{name} {version}",
        ]
        names[f"{license_id}-or-later"] = [
            f"{license_id}-or-later",
            f"{name} {version} or later",
        ]
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            license_id, name = (
                f"CC-{variant}-{version}",
                f"Creative Commons {terms} {version}",
            )
            names[license_id] = [license_id, name, f"{name} {jurisdiction}"]
    for license_id, name_variants in names.items():
        for article, noun in (
            ("", ""),
            ("the", ""),
            ("", "License"),
            ("the", "License"),
            ("a", "License"),
        ):
            yield from (
                (license_id, f"{article} {name} {noun}") for name in name_variants
            )


def license_texts() -> Iterator[tuple[str, str]]:
    """Yield (license id, text) pairs for the standard license texts and file headers."""
    yield "MIT", _MIT_GRANT + _MIT_CONDITIONS
    yield "MIT", _MIT_GRANT
    yield "BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER
    yield "BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    yield "ISC", _ISC
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    for license_id, name, version in _gnu_licenses():
        for work in ("program", "library"):
            yield f"{license_id}-or-later", _GNU_HEADER.format(
                work=work, name=name, version=version
            )


def _gnu_licenses() -> Iterator[tuple[str, str, str]]:
    for family, versions in _GNU_VERSIONS.items():
        for version in versions:
            yield f"{family[:1]}GPL-{version}", f"GNU {family} General Public License", version

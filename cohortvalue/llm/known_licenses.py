"""A starter catalog of license texts and notices, keyed by SPDX identifier.

Long licenses are represented by their digests and standard headers. To match other licenses, load their texts with
``licenses.read_license_folder`` and add them to the catalog.
"""

from collections.abc import Iterator
from itertools import product

# Official texts of common short licenses and standard license headers.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

FULL_TEXTS = {
    "MIT": MIT,
    "BSD-2-Clause": f"{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_CONDITIONS}\n\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}",
    "ISC": f"{ISC_GRANT}, {ISC_CONDITION}.\n\n{ISC_DISCLAIMER}",
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}",
}

HEADERS = {
    "Apache-2.0": APACHE_HEADER,
    "MPL-2.0": MOZILLA_HEADER,
    "GPL-2.0-or-later": GNU_HEADER.format(name="General", version=2),
    "GPL-3.0-or-later": GNU_HEADER.format(name="General", version=3),
    "LGPL-3.0-or-later": GNU_HEADER.format(name="Lesser General", version=3),
    "AGPL-3.0-or-later": GNU_HEADER.format(name="Affero General", version=3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Canonical digests of the full published license texts; the BSD text is the variant that names a university. Where a
# license has a second digest, it covers the terms without the "how to apply" appendix, which many copies omit.
DIGESTS = (
    ("Apache-2.0", "c6028392114c04bb798da69308f04a7b90dd2147b5ae3236c318c1afbb2faa47"),
    ("Apache-2.0", "605ed2421088b644af5935a5b9b1d0ce1c127b84fe5f69a8936afff144365404"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "BSD-3-Clause",
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    ("CC0-1.0", "e90fb380c36c631702e334563b1873b1dba9a847c9bbd95fbb50a6f0bb1ce212"),
    (
        "GFDL-1.2-only",
        "3746144906559c97cf1a493198c7cd09566e4387180b7e1c43ad47099b358921",
    ),
    (
        "GFDL-1.3-only",
        "02cff2d43e45d6f298a1a58c99ad5463f1ee2da970c64b28d8cf93143ec6a552",
    ),
    (
        "GPL-1.0-only",
        "ab8df6b9511e5f0675f10c9479cc1f5c28dfcce52cd740136f353c87381fc31b",
    ),
    (
        "GPL-1.0-only",
        "73bc58215908267d4718ec1f1533e406e9820ead81a3f91bcb79d7197cff22fb",
    ),
    (
        "GPL-2.0-only",
        "830c999b136854fd41207e056633dafb512b40ed988e161e570c09115b0f6bc9",
    ),
    (
        "GPL-2.0-only",
        "dbce59ad057a284d5face8b50395d04f877d5d23e31560ed12baa66060145a59",
    ),
    (
        "GPL-3.0-only",
        "894e8564582e0a7f4af52c4d53f41b480ad88d73871df8041dab7962b5d160b8",
    ),
    (
        "GPL-3.0-only",
        "3dbd1fb3cbdab580a0e25f50ea1bbd6ee5b1de0b33602cb26462bd7342b7c14a",
    ),
    (
        "LGPL-2.0-only",
        "d63d709793ece72ae57d9b6268cff0fcf6c998e18a2a77757fdb89dd590fc78f",
    ),
    (
        "LGPL-2.0-only",
        "69a9d327460545dfb852f2b7f8008a458ffed44800e8b81b5d899ab0e53a7b62",
    ),
    (
        "LGPL-2.1-only",
        "1d29205b4497c423f42d26b763670f3a7ebea3a429ab7958b12880bb957efb28",
    ),
    (
        "LGPL-2.1-only",
        "1870f0596e3df80c077dd3fd06b2a03126d5fc1c66c105a06087e82489aed453",
    ),
    (
        "LGPL-3.0-only",
        "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a",
    ),
    ("MPL-1.1", "78701f96637e86045bde01c3d3d87cc91096fd2e0e217f59d048329e34ede459"),
    ("MPL-2.0", "18575bb0ae1e77aecbc8010eb98381b3f616d765b92d4bc5f796d25c19bcf733"),
)

# License names used in notices: literal names, family and version, or Creative Commons elements.
PLAIN_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
}
FAMILIES = (
    ("Apache-{}", ("Apache License",), ("1.1", "2.0")),
    ("MPL-{}", ("Mozilla Public License", "MPL"), ("1.1", "2.0")),
    ("EPL-{}", ("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    ("BSL-{}", ("Boost Software License",), ("1.0",)),
    ("GPL-{}-only", ("GNU General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")),
    (
        "LGPL-{}-only",
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
        ("2.1", "3.0"),
    ),
    (
        "AGPL-{}-only",
        ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
        ("3.0",),
    ),
    ("GFDL-{}-only", ("GNU Free Documentation License", "GFDL"), ("1.2", "1.3")),
)
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_EDITIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

NOTICE_SUBJECTS = (
    "",
    "This work is ",
    "This project is ",
    "This software is ",
    "This file is ",
    "Content is ",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")

# License categories by reuse restrictions. The first matching identifier prefix determines the category.
CATEGORIES = {
    "proprietary": ("LicenseRef-All-Rights-Reserved",),
    "non_commercial": ("CC-BY-NC",),
    "no_derivatives": ("CC-BY-ND",),
    "copyleft": ("GPL", "LGPL", "AGPL", "GFDL", "MPL", "EPL", "CC-BY-SA"),
    "public_domain": ("CC0", "Unlicense"),
    "permissive": (
        "MIT",
        "BSD",
        "0BSD",
        "ISC",
        "Zlib",
        "Apache",
        "Artistic",
        "BSL",
        "CC-BY",
    ),
}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each license variant: full text with or without a title, header or notice."""
    yield from FULL_TEXTS.items()
    for spdx_id, header in HEADERS.items():
        yield spdx_id, header
        yield spdx_id, header.partition("\n\n")[0]
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
    for spdx_id, names in _iter_license_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for name in (spdx_id, *names):
            yield spdx_id, f"License: {name}"
            if spdx_id in FULL_TEXTS:
                yield spdx_id, f"{name}\n{FULL_TEXTS[spdx_id]}"
                yield spdx_id, f"The {name}\n{FULL_TEXTS[spdx_id]}"
            for subject, verb, article in product(
                NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the ", "a ")
            ):
                yield spdx_id, f"{subject}{verb} under {article}{name}."


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from PLAIN_NAMES.items()
    for id_template, titles, versions in FAMILIES:
        for version in versions:
            variants = sorted({version, version.removesuffix(".0")})
            yield id_template.format(version), tuple(
                map(" ".join, product(titles, ("", "v", "version"), variants))
            )
    for code in CC_LICENSES:
        title = "Creative Commons " + "-".join(
            CC_ELEMENTS[element] for element in code.split("-")
        )
        for version, edition in CC_EDITIONS.items():
            names = (
                f"CC {code} {version}",
                f"{title} {version}",
                f"{title} {version} {edition}",
            )
            yield f"CC-{code}-{version}", tuple(f"{name} License" for name in names)

"""Reference texts of common short licences and standard notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

# Published licence texts and the standard notices recommended by the licence stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
   endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

# Maps each SPDX identifier to its text and commonly used titles.
_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (_ISC.format(condition=_ISC_CONDITION), ["ISC License", "The ISC License"]),
    "0BSD": (_ISC.format(condition=""), ["BSD Zero Clause License"]),
    "BSD-2-Clause": (_BSD.format(third_clause=""), ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (_APACHE_HEADER, []),
    "MPL-2.0": (_MOZILLA_HEADER, []),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.", []),
}

# Components of one-line notices such as "This work is licensed under the MIT License".
_SUBJECTS = [
    "",
    *(f"This {work} is" for work in ("work", "file", "project", "software", "content")),
]
_VERBS = ["licensed", "released", "distributed", "available"]
_LINKS = ["under", "under a", "under the", "under the terms of the"]
_GNU_LICENCES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENCES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

NOTICE_PREFIXES = [" ".join(parts) for parts in product(_SUBJECTS, _VERBS, _LINKS)] + [
    "SPDX-License-Identifier:"
]


def full_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, text)`` for each variant of a licence text or standard header."""
    for licence, (text, titles) in _TEXTS.items():
        yield licence, text
        yield from ((licence, f"{title}\n\n{text}") for title in titles)
    for short_name, (name, versions) in _GNU_LICENCES.items():
        for version, work in product(versions, ["program", "library"]):
            yield f"{short_name}-{float(version)}-or-later", _GNU_HEADER.format(
                work=work, name=name, version=version
            )


def licence_names() -> Iterator[tuple[str, str]]:
    """Yield ``(licence, name)`` for each name that can follow one of the :data:`NOTICE_PREFIXES`."""
    for licence in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "MPL-2.0",
        "CC0-1.0",
    ):
        yield from ((licence, name) for name in (licence, f"{licence} License"))
    for licence, name in (
        ("Apache-2.0", "Apache License"),
        ("MPL-2.0", "Mozilla Public License"),
    ):
        yield from (
            (licence, f"{name} {version_prefix}2.0")
            for version_prefix in ("", "v", "version ")
        )
    for short_name, (full_name, versions) in _GNU_LICENCES.items():
        for version, name, version_prefix in product(
            versions,
            [short_name, f"GNU {short_name}", full_name],
            ["", "v", "version "],
        ):
            for number, scope in product(
                {version, str(float(version))}, ["", "only", "or-later"]
            ):
                yield f"{short_name}-{float(version)}-{scope or 'only'}", f"{name} {version_prefix}{number} {scope}"
    for terms, version in product(_CC_LICENCES, ["3.0", "4.0"]):
        expanded_name = (
            f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))}"
        )
        for name, suffix in product(
            [f"CC {terms}", expanded_name], ["", "License", "International License"]
        ):
            yield f"CC-{terms}-{version}", f"{name} {version} {suffix}"

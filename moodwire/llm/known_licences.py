"""Public licence texts and standard notices, with their SPDX identifiers."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Licence categories, ordered from most to least permissive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Licence(NamedTuple):
    """A licence with its common names and its full texts or standard headers."""

    identifier: str
    category: str
    names: tuple[str, ...]
    texts: tuple[str, ...] = ()


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE {owners} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS
FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE {owner} OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the {} nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v.2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# One-sentence notices are generated from every combination of subject, verb, article and name.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "the terms of the")

# Creative Commons licence elements, and the category of each combination.
_CC_ELEMENTS = dict(
    BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
)
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


def _format_bsd_text(organization: str | None, owners: str, owner: str) -> str:
    third_clause = _BSD_THIRD_CLAUSE.format(organization) if organization else ""
    return _BSD.format(third_clause=third_clause, owners=owners, owner=owner)


def _generate_gnu_licences(code: str, name: str, version: str) -> Iterator[Licence]:
    short_version = version.removesuffix(".0")
    names = (
        f"{name}, version {short_version}",
        f"{name} v{version}",
        f"{code} v{short_version}",
    )
    or_later_names = tuple(f"{alias} or later" for alias in names)
    headers = tuple(
        _GNU_HEADER.format(work=work, name=name, version=short_version)
        for work in ("program", "library")
    )
    yield Licence(f"{code}-{version}-only", "copyleft", names)
    yield Licence(f"{code}-{version}-or-later", "copyleft", or_later_names, headers)


def _generate_cc_licences(version: str, jurisdiction: str) -> Iterator[Licence]:
    for code, category in _CC_CATEGORIES.items():
        name = f"Creative Commons {'-'.join(map(_CC_ELEMENTS.get, code.split('-')))} {version}"
        names = (
            f"CC {code} {version}",
            f"{name} License",
            f"{name} {jurisdiction} License",
        )
        yield Licence(
            f"CC-{code}-{version}", category, (*names, *(f"a {n}" for n in names[1:]))
        )


LICENCES = (
    Licence("CC0-1.0", "public_domain", ("CC0", "CC0 1.0", "CC0 1.0 Universal")),
    Licence("Unlicense", "public_domain", ("Unlicense",)),
    Licence("MIT", "permissive", ("MIT License", "MIT"), (_MIT,)),
    Licence(
        "ISC", "permissive", ("ISC License",), (_ISC.format(condition=_ISC_CONDITION),)
    ),
    Licence(
        "0BSD", "permissive", ("BSD Zero Clause License",), (_ISC.format(condition=""),)
    ),
    Licence("Zlib", "permissive", ("zlib License",), (_ZLIB,)),
    Licence(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License", "Simplified BSD License"),
        (_format_bsd_text(None, "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"),),
    ),
    Licence(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License", "New BSD License"),
        (
            _format_bsd_text(
                "copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"
            ),
            _format_bsd_text("University", "REGENTS", "REGENTS"),
        ),
    ),
    Licence(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
        (_APACHE_HEADER, _APACHE_HEADER.partition("\n\n")[0]),
    ),
    Licence(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "MPL 2.0"),
        (_MOZILLA_HEADER,),
    ),
    *_generate_gnu_licences("GPL", "GNU General Public License", "2.0"),
    *_generate_gnu_licences("GPL", "GNU General Public License", "3.0"),
    *_generate_gnu_licences("LGPL", "GNU Lesser General Public License", "2.1"),
    *_generate_gnu_licences("LGPL", "GNU Lesser General Public License", "3.0"),
    *_generate_gnu_licences("AGPL", "GNU Affero General Public License", "3.0"),
    *_generate_cc_licences("3.0", "Unported"),
    *_generate_cc_licences("4.0", "International"),
    Licence(
        "LicenseRef-all-rights-reserved", "proprietary", (), ("All rights reserved.",)
    ),
)


def generate_wordings(licence: Licence) -> Iterator[str]:
    """Yield all known wordings of a licence: its notices and its texts with and without a title."""
    yield f"SPDX-License-Identifier: {licence.identifier}"
    yield from licence.texts
    for name in licence.names:
        for title in (name, f"The {name}", f"The {name} ({licence.identifier})"):
            yield from (f"{title}\n\n{text}" for text in licence.texts)
        for subject, verb, article in product(_SUBJECTS, _VERBS, _ARTICLES):
            yield f"{subject} {verb} under {article} {name}."

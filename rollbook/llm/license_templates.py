"""Default license text and notice templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text or notice, labeled with its SPDX `license_id`.

    A match must contain all `required` words, which distinguish the license from similar ones.
    """

    license_id: str
    text: str
    required: str = ""


# Prefixes and license names used to generate one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "This work is licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_GNU_VERSIONS = {
    f"{family}-{float(version)}": (name, version)
    for family, (name, versions) in _GNU.items()
    for version in versions
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        spdx_id: [f"the {name}, version {version}"]
        for spdx_id, (name, version) in _GNU_VERSIONS.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"a Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}",
        ]
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
_OPTIONAL_WORDS = {"a", "the", "license", "license,", "version"}

# Standard texts that these licenses ask users to reproduce.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {} as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _required_words(name: str) -> str:
    return " ".join(
        word for word in name.split() if word.lower() not in _OPTIONAL_WORDS
    )


TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", f"{_MIT} {_MIT_DISCLAIMER}"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "All rights reserved"
    ),
    *(
        Template(spdx_id, _GNU_HEADER.format(*gnu), " ".join(gnu))
        for spdx_id, gnu in _GNU_VERSIONS.items()
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}")
        for spdx_id in _NAMES
    ),
    *(
        Template(spdx_id, f"{prefix} {name}", _required_words(name))
        for spdx_id, names in _NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)

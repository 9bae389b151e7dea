"""Text templates for common licences, keyed by SPDX identifier.

Short licences are included in full. Long licences are identified by their title and standard
notice, both of which appear in the full text.
"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. """

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission. """

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is"
and any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the
copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods
or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or
otherwise) arising in any way out of the use of this software, even if advised of the possibility
of such damage."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
Software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no
event shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# This phrase often precedes an open licence, so it applies only when no other licence matches.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_title_variants(*titles: str) -> list[str]:
    return [
        variant
        for title in titles
        for variant in (title, f"Licensed under the {title}")
    ] + [f"Released under the {titles[0]}"]


def _build_gnu_variants(kind: str, version: str) -> list[str]:
    name = f"GNU {kind} Public License"
    return [
        *_build_title_variants(f"{name}, version {version}"),
        _GNU.format(name=name, version=version),
    ]


def _build_creative_commons_variants(code: str) -> list[str]:
    terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
    return _build_title_variants(
        f"CC {code} 4.0", f"Creative Commons {terms} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "MIT": [*_build_title_variants("MIT License"), _MIT],
    "ISC": [*_build_title_variants("ISC License"), _ISC],
    "BSD-2-Clause": [
        *_build_title_variants("BSD 2-Clause License"),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        *_build_title_variants("BSD 3-Clause License"),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "Apache-2.0": [*_build_title_variants("Apache License, Version 2.0"), _APACHE],
    "MPL-2.0": [
        *_build_title_variants("Mozilla Public License, Version 2.0"),
        _MOZILLA,
    ],
    "GPL-2.0": _build_gnu_variants("General", "2"),
    "GPL-3.0": _build_gnu_variants("General", "3"),
    "LGPL-2.1": _build_gnu_variants("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_variants("Lesser General", "3"),
    "AGPL-3.0": _build_gnu_variants("Affero General", "3"),
    "CC0-1.0": _build_title_variants("CC0 1.0 Universal"),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    **{
        f"CC-{code}-4.0": _build_creative_commons_variants(code)
        for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    },
}

TEMPLATES = (
    *(
        (spdx_id, template)
        for spdx_id, templates in _LICENSE_TEXTS.items()
        for template in templates
    ),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_TEXTS),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

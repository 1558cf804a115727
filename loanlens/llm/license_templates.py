"""Standard notices and full texts of common licenses, labeled by SPDX identifier."""

from importlib.resources import files

_GNU_NOTICE = """This {work} is free software; you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation; either version {version} of
    the License, or (at your option) any later version. This {work} is distributed in the hope that
    it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
    have received a copy of the {name} along with this {work}."""

# GNU licenses as (SPDX identifier, title, version, type of work named in the notice).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2", "program"),
    ("GPL-3.0", "GNU General Public License", "3", "program"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "library"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "library"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "program"),
)

# Creative Commons licenses as (short code, full name of the terms).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    If a copy of the MPL was not distributed with this file, You can obtain one at
    mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""

_NOTICES = (
    ("MIT", _MIT),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", _BSD.format(clause="")),
    ("BSD-3-Clause", _BSD.format(clause=_BSD_THIRD_CLAUSE)),
    ("ISC", _ISC),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    *(
        (spdx, _GNU_NOTICE.format(name=n, version=v, work=w))
        for spdx, n, v, w in _GNU_LICENSES
    ),
    *(
        (spdx, f"Licensed under the {name}, version {v}.")
        for spdx, name, v, _ in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.")
        for code, _ in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"Licensed under a Creative Commons {terms} 4.0 International License.",
        )
        for code, terms in _CREATIVE_COMMONS
    ),
)

TEMPLATES = (
    *_NOTICES,
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(_NOTICES)),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def _load_full_texts() -> tuple[tuple[str, str], ...]:
    """Load the files in ``license_texts`` as (file stem, text) pairs.

    The Affero license and the Creative Commons variants share most of their text with a base
    license. A variant without its own file reuses the base text with the title replaced, so the
    two can be distinguished by title.
    """
    texts_dir = files("loanlens.llm") / "license_texts"
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in texts_dir.iterdir()
    }
    affero = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL")
    affero = affero.replace("GNU General", "GNU Affero General")
    texts.setdefault("AGPL-3.0", affero.replace("29 June 2007", "19 November 2007"))
    for code, terms in _CREATIVE_COMMONS:
        base_code = "BY-SA" if code.endswith("SA") else "BY"
        base_title = f"{dict(_CREATIVE_COMMONS)[base_code]} 4.0"
        variant_text = texts[f"CC-{base_code}-4.0"].replace(base_title, f"{terms} 4.0")
        texts.setdefault(f"CC-{code}-4.0", variant_text)
    return tuple(sorted(texts.items()))


FULL_TEXTS = _load_full_texts()

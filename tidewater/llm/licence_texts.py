"""Known licence texts and one-line notices, as published, without copyright lines.

Long texts lie in the folder ``licence_files``, each named after its licence.
"""

from __future__ import annotations

import re
from importlib.resources import files

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

BSD_HEAD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

SHORT_LICENCES = {
    "MIT": MIT,
    "ISC": f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_DISCLAIMER}",
    "0BSD": f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{BSD_HEAD}\n\n{BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{BSD_HEAD}\n\n{BSD_NAMES}\n\n{BSD_DISCLAIMER}",
}

# Headings under which the short texts are published; the long ones have theirs in the text.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}

# What may follow the terms: instructions for using the licence, often left out.
APPENDIX = re.compile(r"^\W*(?:END OF TERMS AND CONDITIONS|Exhibit A\b|APPENDIX: How to apply|How to Apply These Terms)", re.M)


def short_forms(name: str, text: str) -> set[str]:
    """A short text with and without its headings and clause numbers, and with either word for the holder."""
    bodies = {text, text.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")}
    bodies |= {re.sub(r"(?m)^\d\. ", "", body) for body in bodies}
    return {f"{title}\n\n{body}" for title in ("", *TITLES[name]) for body in bodies}


def long_forms(text: str) -> set[str]:
    """A long text with and without its heading and what follows the terms."""
    ends = [len(text), *(at for m in APPENDIX.finditer(text) for at in (m.start(), m.end()))]
    heading = re.compile(r"\n\s*\n").search(text, len(text) - len(text.lstrip())).end()
    return {text[begin:end] for begin in (0, heading) for end in ends}


def known_licences() -> list[tuple[str, str]]:
    """(licence, text) for every form of the known texts."""
    found = [(name, form) for name, text in SHORT_LICENCES.items() for form in sorted(short_forms(name, text))]
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = short_forms(name, text) if name in TITLES else long_forms(text)
        found += [(name, form) for form in sorted(forms)]
    return found


# Names by which notices call a licence.
NOTICE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    **{
        f"{short}-{number}": tuple(
            name
            for n in {number, number.removesuffix(".0")}
            for name in (f"GNU {full}, version {n}", f"GNU {full} version {n}", f"GNU {full} v{n}", f"{short}v{n}", f"{short}-{n}", f"GNU {short}v{n}")
        )
        for short, full, numbers in (
            ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
            ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
            ("LGPL", "Library General Public License", ("2.0",)),
            ("GFDL", "Free Documentation License", ("1.2", "1.3")),
        )
        for number in numbers
    },
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}

VERBS = ("licensed under", "released under", "distributed under", "available under", "made available under")
ENDS = ("", ' (the "License")')

# First sentences of the standard headers of source files.
GNU_HEADER = (
    "{what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation{comma} either version {n} of the License, or (at your option) any later version."
)
ONLY_HEADER = (
    "{what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} "
    "{version} as published by the Free Software Foundation."
)
HEADERS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this software except in compliance with the License.',
        'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "MPL-1.1": (
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC0-1.0": ("Released into the public domain under CC0 1.0.",),
}


def gnu_headers() -> list[tuple[str, str]]:
    """(licence, sentence) for the header that GNU licences ask for, in its usual wordings."""
    found = []
    for short, name, numbers in (
        ("GPL", "General Public License", ("1", "2", "3")),
        ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("LGPL", "Library General Public License", ("2",)),
    ):
        for n in numbers:
            licence = f"{short}-{n}" if "." in n else f"{short}-{n}.0"
            for what in ("This program", "This library", "This file", "This software", "It", "This package"):
                found.append((licence, GNU_HEADER.format(what=what, colon=":", comma=",", name=name, n=n)))
                found.append((licence, ONLY_HEADER.format(what=what, colon=":", name=name, version=f"version {n}")))
    return found


def known_notices() -> list[tuple[str, str]]:
    """(licence, sentence) for notices, headers and SPDX lines of the known licences."""
    found = [(licence, text) for licence, texts in HEADERS.items() for text in texts] + gnu_headers()
    for licence, names in NOTICE_NAMES.items():
        found += [
            (licence, f"{verb} {article}{name}{end}")
            for verb in VERBS for article in ("", "the ", "the terms of the ") for name in names for end in ENDS
        ]
    spdx = {*NOTICE_NAMES, *(name for name, _ in known_licences())}
    found += [(name, f"SPDX-License-Identifier: {name}{more}") for name in sorted(spdx) for more in ("", "-only", "-or-later")]
    return found

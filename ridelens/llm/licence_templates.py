"""Statements, notices and full texts by which documents name or hold common licences, by SPDX identifier.

Close relatives each have their own templates, so that a text is most like the right one.
A full text of a GNU licence counts as that version only.
"""

from __future__ import annotations

from importlib.resources import files

#: Names that statements use.
_NAMES = {
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal License"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"),
    "EUPL-1.2": ("European Union Public Licence 1.2", "EUPL, Version 1.2"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}
_GNU = {
    "GPL": (("GNU General Public License",), ("1", "2", "3"), "GPL-1.0-or-later"),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License"), ("2", "2.1", "3"), "LGPL-2.0-or-later"),
    "AGPL": (("GNU Affero General Public License",), ("3",), "AGPL-3.0-or-later"),
    "GFDL": (("GNU Free Documentation License",), ("1.1", "1.2", "1.3"), "GFDL-1.1-or-later"),
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _named() -> list[tuple[str, str]]:
    """Short names follow "under the"; for longer ones, of which a word may differ, "licensed" counts too."""
    found = []
    for spdx, names in _NAMES.items():
        found.append((spdx, f"SPDX-License-Identifier: {spdx}"))
        for name in names:
            short = len(name.replace("-", " ").split()) <= 3
            found.append((spdx, f"{'' if short and ' ' in name else 'licensed '}under the {name}"))
    return found + [("MIT", "Licensed under MIT."), ("MIT", "Released under MIT."), ("Apache-2.0", "Licensed under Apache 2.0.")]


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, (names, versions, unnumbered) in _GNU.items():
        found += [(unnumbered, f"{start} under the {name}.") for name in names for start in ("Licensed", "This work is licensed")]
        for version in versions:
            number = version if "." in version else f"{version}.0"
            only, later = f"{short}-{number}-only", f"{short}-{number}-or-later"
            found += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in (only, later)]
            found += [(only, f"Licensed under the {short}v{version}."), (only, f"Licensed under the {short}-{number}."),
                      (later, f"Licensed under the {short}v{version} or later.")]
            for name in names:
                notice = f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation;"
                found += [
                    (only, f"This work is licensed under the {name}, version {version}."),
                    (only, f"Licensed under the {name}, version {version}."), (only, f"Licensed under the {name} v{version}."),
                    (later, f"Licensed under the {name}, version {version} or later."),
                    (later, f"Licensed under the {name}, version {version} or any later version."),
                    (later, f"Licensed under the {name} v{version} or later."),
                    (only, f"This program is free software; {notice} version {version} of the License."),
                    (only, f"This program is free software; {notice} version {version}."),
                    (later, f"This program is free software; {notice} either version {version} of the License, or (at your option) any later version."),
                ]
    return found


def _creative_commons() -> list[tuple[str, str]]:
    found = []
    for short, name in _CC.items():
        for version, kind in _CC_VERSIONS.items():
            found += [(f"CC-{short}-{version}", text) for text in (
                f"This work is licensed under a Creative Commons {name} {version} {kind} License.",
                f"Licensed under CC {short} {version}.", f"SPDX-License-Identifier: CC-{short}-{version}",
                f"creativecommons.org/licenses/{short}/{version}", f"Creative Commons {name} {version} {kind} Public License")]
    return found


_PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
               "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
               "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
               "Software is furnished to do so")
_MIT_WARRANTY = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                 "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
                 "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
                 "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
          "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
          "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = (f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission.")
_BSD_WARRANTY = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
                 "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
                 "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
                 "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF "
                 "USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
                 "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
                 "OF THE POSSIBILITY OF SUCH DAMAGE.")

_NOTICES = (
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", f"{_BSD_2} {_BSD_WARRANTY}"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _BSD_3),
    ("BSD-3-Clause", f"{_BSD_3} {_BSD_WARRANTY}"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
                "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT-0", f"{_PERMISSION}."),
    ("MIT-0", f"{_PERMISSION}. {_MIT_WARRANTY}"),
    ("MIT", f"{_PERMISSION}, subject to the following conditions:"),
    ("MIT", f"{_PERMISSION}, subject to the following conditions: The above copyright notice and this permission notice shall be included "
            f"in all copies or substantial portions of the Software. {_MIT_WARRANTY}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
                  "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
                  "commercial or non-commercial, and by any means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you "
             "must not claim that you wrote the original software."),
)

_NETWORK_USE = """
Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the
Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version
supports such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source
from a network server at no charge, through some standard or customary means of facilitating copying of software. This Corresponding Source
shall include the Corresponding Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to the
following paragraph. Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The terms of this
License will continue to apply to the part which is the covered work, but the work with which it is combined will remain governed by version 3
of the GNU General Public License.
"""


def _full_texts() -> list[tuple[str, str]]:
    """The files of ``licence_texts``, and the Affero licence: the GPL's terms by its own name and with another section 13."""
    folder = files(__package__) / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    before, rest = texts["GPL-3.0-only"].split("  13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("  14. Revised Versions"):]
    own_name = lambda part: part.replace("GNU General Public", "GNU Affero General Public")
    terms = own_name(before[before.index("TERMS AND CONDITIONS"):])
    return sorted({**texts, "AGPL-3.0-only": f"{terms} 13. {_NETWORK_USE} {own_name(after)}"}.items())


TEMPLATES = (*_named(), *_gnu(), *_creative_commons(), *_full_texts(), *_NOTICES)

"""Text templates for detecting common licenses, keyed by SPDX identifier."""

from pathlib import Path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons license conditions and version names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _creative_commons_names(code: str, version: str) -> list[str]:
    conditions = _CC_CONDITIONS[code]
    if version < "4.0":
        conditions = conditions.replace("NoDerivatives", "NoDerivs")
    title = f"Creative Commons {conditions} {version} {_CC_VERSIONS[version]} License"
    return [f"CC {code} {version}", title]


# Names used for each license in short notices.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License Version 1.0"],
    **{
        f"CC-{code}-{version}": _creative_commons_names(code, version)
        for code in _CC_CONDITIONS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License Version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License Version 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": [
        "GNU Lesser General Public License version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
_NOTICE_TEMPLATES = (
    *(
        f"This {noun} is licensed under the {{}}"
        for noun in ("work", "file", "project", "software")
    ),
    "Licensed under {}",
    *(
        f"{prefix} under the {{}}"
        for prefix in ("Released", "Distributed", "Text is available")
    ),
)

# Titles that identify the full texts of long licenses.
_LICENSE_TITLES = {
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "Apache-2.0": "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
}

# License grants and standard headers.
_GNU_TEMPLATE = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {} This
software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for
a particular purpose are disclaimed. In no event shall the copyright holder or contributors be
liable for any direct, indirect, incidental, special, exemplary, or consequential damages
(including, but not limited to, procurement of substitute goods or services; loss of use, data, or
profits; or business interruption) however caused and on any theory of liability, whether in
contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""
_LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_TEMPLATE.format("Affero General", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEMPLATE.format(""),
    "BSD-3-Clause": _BSD_TEMPLATE.format(_NO_ENDORSEMENT),
    "GPL-2.0": _GNU_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_TEMPLATE.format("General", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_TEMPLATE.format("Lesser General", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the
        use or other dealings in the software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def common_templates() -> list[tuple[str, str]]:
    """Return (license ID, template) pairs for license texts, titles, short notices and SPDX tags.

    GNU licenses are reported by version, without distinguishing `-only` from `-or-later`.
    """
    notices = [
        (id_, n.format(name))
        for id_ in _LICENSE_NAMES
        for name in _LICENSE_NAMES[id_]
        for n in _NOTICE_TEMPLATES
    ]
    tags = [
        (id_, f"{label}: {id_}{suffix}")
        for id_ in _LICENSE_NAMES
        for label in ("SPDX-License-Identifier", "License")
        for suffix in (("", "-only", "-or-later") if "GPL" in id_ else ("",))
    ]
    return [*_LICENSE_TEXTS.items(), *_LICENSE_TITLES.items(), *notices, *tags]


def read_templates(directory: str) -> list[tuple[str, str]]:
    """Read additional templates from local files named `<license>.txt`."""
    files = sorted(Path(directory).glob("*.txt"))
    return [(file.stem, file.read_text(encoding="utf-8")) for file in files]

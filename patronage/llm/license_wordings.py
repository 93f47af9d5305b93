"""Wordings of common licences: the names in notices, and the usual longer texts.

The long texts are the published permission notices and headers of the licences,
without names and years.
"""

#: Licence -> names that notices give it.
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL 3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL 3.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}

#: What a notice says around the name.
NOTICES = [
    "Released under the {}.",
    "Licensed under the {}.",
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "This project is licensed under the terms of the {}.",
    "Distributed under the {}.",
    "License: {}",
    "{} licensed",
    "{}-licensed",
]

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

#: How the title pages of the GNU licences begin.
_TITLE = "GNU {} LICENSE Version {}"

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the Software."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: Licence -> longer texts that stand for it on their own.
TEXTS = {
    "MIT": [
        _MIT + " " + _WARRANTY,
        _MIT,  # what is left where the warranty text differs or is cut off
    ],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "GPL-2.0": [_GNU.format("GNU General Public License", 2), _TITLE.format("GENERAL PUBLIC", "2, June 1991")],
    "GPL-3.0": [_GNU.format("GNU General Public License", 3), _TITLE.format("GENERAL PUBLIC", "3, 29 June 2007")],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
        _TITLE.format("LESSER GENERAL PUBLIC", "2.1, February 1999"),
    ],
    "LGPL-3.0": [_GNU.format("GNU Lesser General Public License", 3), _TITLE.format("LESSER GENERAL PUBLIC", "3, 29 June 2007")],
    "AGPL-3.0": [_GNU.format("GNU Affero General Public License", 3), _TITLE.format("AFFERO GENERAL PUBLIC", "3, 19 November 2007")],
}


def wordings() -> dict[str, list[str]]:
    """All wordings of each licence: notices with each of its names and its SPDX identifier, SPDX tags, and longer texts."""
    return {
        licence: [f"SPDX-License-Identifier: {licence}"]
        + [notice.format(name) for name in names for notice in NOTICES]
        # An identifier alone doesn't say that it is a licence.
        + [notice.format(licence) for notice in NOTICES if "licensed" in notice.lower() or "License:" in notice]
        + TEXTS.get(licence, [])
        for licence, names in NAMES.items()
    }

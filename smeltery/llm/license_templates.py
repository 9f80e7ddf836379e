"""Templates for common license notices, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. A match must include all of its distinguishing ``key_words``.

    Keywords identify the license name or version; a template that states neither needs none. The
    first keyword, if any, seeds the search, so it should be a rare word.
    """

    license: str
    key_words: str
    text: str


# SPDX identifier, keywords and license name as it appears in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "mit license", "the MIT License"),
    ("ISC", "isc license", "the ISC License"),
    ("Apache-2.0", "apache 2", "the Apache License, Version 2.0"),
    ("MPL-2.0", "mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("BSD-2-Clause", "bsd 2 clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "bsd 3 clause", "the BSD 3-Clause License"),
    ("GPL-2.0", "gnu general 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "gnu general 3", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "lesser 2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "lesser 3", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "affero 3", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "cc0", "CC0 1.0"),
]

# Creative Commons license variants, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LICENSE_NAMES += [
    (f"CC-{abbreviation}-4.0", name, name)
    for abbreviation, full_name in _CREATIVE_COMMONS.items()
    for name in (f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0")
]

# Grant clauses from license texts and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

TEMPLATES = (
    *(
        LicenseTemplate(license_id, keywords, f"{verb} under {name}")
        for license_id, keywords, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    LicenseTemplate("MIT", "", _MIT),
    LicenseTemplate("ISC", "", _ISC),
    LicenseTemplate("Apache-2.0", "apache 2", _APACHE),
    LicenseTemplate("MPL-2.0", "mozilla 2", _MPL),
    LicenseTemplate("BSD-2-Clause", "", _BSD),
    LicenseTemplate("BSD-3-Clause", "", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("GPL-2.0", "gnu 2", _GNU.format("General", "2")),
    LicenseTemplate("GPL-3.0", "gnu 3", _GNU.format("General", "3")),
    LicenseTemplate("LGPL-2.1", "lesser 2.1", _GNU.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", "lesser 3", _GNU.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", "affero 3", _GNU.format("Affero General", "3")),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved rights all", "All rights reserved"
    ),
)

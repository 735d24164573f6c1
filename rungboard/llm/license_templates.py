"""Text templates for common licences and the notices that reference them."""

NO_LICENSE = "LicenseRef-All-Rights-Reserved"

# Creative Commons condition names by abbreviation, and edition names by version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}

# GNU licences as (variant, version, date in the title of the full text).
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
}

# Maps each SPDX identifier to the licence names used in notices.
LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {full_name} {version} {edition} License",
            f"the Creative Commons {full_name} {version} {edition} License",
        )
        for code, full_name in CC_CONDITIONS.items()
        for version, edition in CC_VERSIONS.items()
    },
    "CC0-1.0": ("CC0 1.0",),
    **{
        spdx_id: (f"the GNU {variant} Public License, version {version}",)
        for spdx_id, (variant, version, _) in GNU_LICENSES.items()
    },
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# Phrases that follow "Licensed", "Released", "This work is available", etc. in a notice.
NOTICE_FORMS = "under {}", "under the terms of {}"

# Required keywords: if a template contains one, a matching passage must too. The same applies to
# the template's numbers and the words of its licence name.
NAMING_WORDS = "attribution", "conditions", "gnu", "license", "mozilla", "under"

# Keywords that distinguish licence variants. A passage and its template must contain the same ones.
VARIANT_WORDS = (
    """acknowledgment advertising affero alike commercial derivatives endorse lesser nc
    nd noderivatives noncommercial sa sharealike""".split()
)

# Paragraphs from the licence texts and their standard file headers.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """* Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

APACHE_TERMS = """Unless required by applicable law or agreed to in writing, software distributed
under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and
limitations under the License."""

GNU_TITLE = "GNU {} Public License, Version {}, {}"

GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

UNLICENSE_DEDICATION = (
    "This is free and unencumbered software released into the public domain."
)

# Long licences are matched by their title or standard notice.
LICENSE_TEXTS = (
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("Apache-2.0", APACHE_GRANT),
    ("Apache-2.0", f"{APACHE_GRANT}\n\n{APACHE_TERMS}"),
    ("BSD-2-Clause", f"{BSD_TWO_CLAUSES}\n\n{BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_TWO_CLAUSES}\n\n{BSD_THIRD_CLAUSE}\n\n{BSD_DISCLAIMER}"),
    *(
        (
            f"CC-{code}-4.0",
            f"Creative Commons {full_name} 4.0 International Public License",
        )
        for code, full_name in CC_CONDITIONS.items()
    ),
    ("CC0-1.0", "Creative Commons Legal Code: CC0 1.0 Universal"),
    *((spdx_id, GNU_GRANT.format(*fields)) for spdx_id, fields in GNU_LICENSES.items()),
    *((spdx_id, GNU_TITLE.format(*fields)) for spdx_id, fields in GNU_LICENSES.items()),
    ("ISC", ISC_GRANT),
    (NO_LICENSE, "All rights reserved."),
    ("MIT", MIT_GRANT),
    ("MIT", f"{MIT_GRANT}\n\n{MIT_TERMS}"),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
    ),
    ("MPL-2.0", MPL_HEADER),
    ("Unlicense", UNLICENSE_DEDICATION),
)

TEMPLATES = (
    *LICENSE_TEXTS,
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES),
    *(
        (spdx_id, form.format(name))
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for form in NOTICE_FORMS
    ),
)

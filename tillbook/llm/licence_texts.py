"""Default templates: the standard notices and opening terms of common public licences."""

UNKNOWN_LICENCE = "NOASSERTION"

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: 1. Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    ' "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED'
    " WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_NO_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission. "
)

# Licence text used to recognise a licence file or full header, keyed by SPDX identifier.
LICENCE_TERMS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(_NO_ENDORSEMENT_CLAUSE),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by"
        " any means."
    ),
}

# The name, version and date of each GNU licence, used to fill the three notice formats below.
_GNU_LICENCES = {
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
}
_GNU_NOTICE_FORMATS = (
    "Licensed under the GNU {0}, version {1}.",
    "GNU {0} Version {1}, {2} Copyright (C)",
    "free software: you can redistribute it and/or modify it under the terms of the GNU {0} as"
    " published by the Free Software Foundation, either version {1} of the License",
)

# Creative Commons licence abbreviations mapped to their full names.
_CC_LICENCES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_NOTICE_FORMATS = (
    "Licensed under CC {0} 4.0.",
    "Creative Commons {1} 4.0 International",
)

_SHORT_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]

_TEXTS = [
    *LICENCE_TERMS.items(),
    *_SHORT_NOTICES,
    *(
        (spdx_id, fmt.format(*fields))
        for spdx_id, fields in _GNU_LICENCES.items()
        for fmt in _GNU_NOTICE_FORMATS
    ),
    *(
        (f"CC-{short_name}-4.0", fmt.format(short_name, full_name))
        for short_name, full_name in _CC_LICENCES.items()
        for fmt in _CC_NOTICE_FORMATS
    ),
]

TEMPLATES = (
    *_TEXTS,
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_TEXTS)),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

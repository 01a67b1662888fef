"""Text templates for common licenses and license notices, labelled by SPDX identifier where one exists."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for a license. A license can have multiple templates."""

    license: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-sentence notices, after "licensed/released/distributed/available under".
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", name)
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {code} {version}", f"a Creative Commons {terms} {version}")
    ),
]

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    *(
        LicenseTemplate(spdx, _GNU.format(name=name, version=version))
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(LicenseTemplate(spdx, f"under {name}") for spdx, name in _LICENSE_NAMES),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES)
    ),
)

# Every template contains at least one of these keywords, ignoring case. Only the text around them is scanned.
LICENSE_KEYWORDS = (
    "cc by",
    "cc-by",
    "cc0",
    "copyright",
    "creative",
    "licen",
    "permission",
    "public domain",
    "redistribut",
    "rights",
)

# Words that distinguish licenses or negate their meaning. Like version numbers, they must match exactly.
DISTINGUISHING_WORDS = frozenset(
    "affero agpl apache attribution bsd cc cc0 gnu gpl isc lesser lgpl library mit mozilla mpl nc nd neither never no "
    "noderivatives noderivs non noncommercial nor not sa sharealike without".split()
)

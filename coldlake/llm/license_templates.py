"""License notice templates, keyed by SPDX identifier where one exists.

Covers the licenses' standard headers and grant clauses, and their common short notices.
"""

# License names as they appear in short notices.
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MIT": ("the MIT License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version.
"""
# The conditions appear as both numbered and bulleted lists.
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {} Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    {} Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD = {
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT,
}

_HEADERS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    """,
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_HEADERS.items(),
    *((spdx, text.format("1.", "2.", "3.")) for spdx, text in _BSD.items()),
    *((spdx, text.format("*", "*", "*")) for spdx, text in _BSD.items()),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
)

# Word prefixes that mark a candidate passage. Every template contains at least one.
CUES = ("licen", "released", "reserved", "permission", "redistribut")

# Words that negate a notice when they directly precede it.
NEGATIONS = frozenset(["not", "never"])

# Words whose addition or removal changes the license, negates it, or reduces the notice to a
# mere mention.
DECISIVE_WORDS = NEGATIONS.union(
    "no non nor neither only except without lesser affero nc nd sa noncommercial "
    "commercial noderivatives sharealike apache mit bsd isc mozilla mpl gnu gpl lgpl agpl cc cc0 "
    "creative sell modify under".split()
)

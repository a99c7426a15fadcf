"""Templates for common license texts and notices, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. A match must contain every word in ``essential``."""

    license: str
    text: str
    essential: str = ""


_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_WARRANTY = """The Software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular
purpose and noninfringement. In no event shall the authors or copyright holders be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_ISC_WARRANTY = """The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} General Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

_GNU_STATEMENT = (
    "licensed under the GNU {kind} General Public License, version {version}"
)

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_UNLICENSE_REST = """In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors.
We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law. The software is provided "as is", without
warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software. For more information, please refer to https://unlicense.org"""

# GNU licenses as (SPDX identifier, variant, version).
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons licenses as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("MIT", _MIT_GRANT),
    Template("MIT", "released under the MIT License", "MIT License"),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE_NOTICE, "Apache 2"),
    Template(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    Template("MPL-2.0", _MOZILLA_NOTICE, "Mozilla 2"),
    Template("Unlicense", _UNLICENSE),
    Template("MIT", f"{_MIT_GRANT} {_MIT_WARRANTY}"),
    Template("ISC", f"{_ISC_GRANT} {_ISC_WARRANTY}"),
    Template("BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_WARRANTY}"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_WARRANTY}",
        "endorse",
    ),
    Template("Unlicense", f"{_UNLICENSE} {_UNLICENSE_REST}"),
    Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        Template(
            spdx_id,
            text.format(kind=variant, version=version),
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in _GNU
        for text in (_GNU_NOTICE, _GNU_STATEMENT)
    ),
    *(
        Template(f"CC-{abbreviation}-4.0", text, required_words)
        for abbreviation, full_name in _CREATIVE_COMMONS
        for text, required_words in (
            (f"licensed under CC {abbreviation} 4.0", f"CC {abbreviation} 4"),
            (
                f"Creative Commons {full_name} 4.0 International License",
                f"{full_name} 4",
            ),
        )
    ),
)

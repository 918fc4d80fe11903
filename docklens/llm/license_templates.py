"""Templates for common license notices, covering both the official text and common variants.

Licenses are named by their SPDX identifiers. Matching ignores case, punctuation and whitespace.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of one license notice. A license may have several templates."""

    license: str
    text: str


_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""

_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# Identifier, full name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license codes and the full names of their terms.
_CC_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = ("3.0", "4.0")


def _build_gnu_templates(
    spdx_id: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    return (
        LicenseTemplate(spdx_id, f"licensed under the {name}, version {version}"),
        LicenseTemplate(
            f"{spdx_id}-or-later", _GNU_HEADER.format(name=name, version=version)
        ),
    )


def _build_cc_templates(code: str, version: str) -> tuple[LicenseTemplate, ...]:
    name = "-".join(_CC_TERMS[term] for term in code.split("-"))
    notices = (
        f"licensed under CC {code} {version}",
        f"licensed under a Creative Commons {name} {version}",
    )
    return tuple(LicenseTemplate(f"CC-{code}-{version}", notice) for notice in notices)


TEMPLATES = (
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("MIT", "Released under the MIT License."),
    LicenseTemplate("BSD-2-Clause", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "dedicated to the public domain under CC0 1.0"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for code in _CC_CODES
        for version in _CC_VERSIONS
        for template in _build_cc_templates(code, version)
    ),
)

# Prefilter: every template contains one of these keywords, so passages without any can be skipped.
CUE_PATTERN = r"licen[sc]|copyright|reserved|permission|redistribut|domain"

# Words that distinguish one license from another. A passage that differs in any of them does not match the template.
DISTINGUISHING_WORD_PATTERN = (
    r"\d+\.[\d.]+|mit|apache|mozilla|general|lesser|library|affero|later"
    r"|cc0?|sa|nd|nc|attribution|sharealike|noderiv\w+|non|(non)?commercial"
)
NEGATION_PATTERN = r"no|not|never|neither|nor|without|\w+n['’]t"

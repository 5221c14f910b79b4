"""License names, standard passages and templates for generating labeled training paragraphs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """The names used to cite a license family, and passages from its standard texts."""

    names: tuple[str, ...]
    passages: tuple[str, ...] = ()


def _build_gnu_family(name: str, acronym: str, *versions: str) -> LicenseFamily:
    names = [f"GNU {name}", f"GNU {acronym}", f"{acronym} license"]
    for version in versions:
        names += [f"GNU {name}, version {version}", f"{acronym}v{version}"]
        names += [f"{acronym}-{float(version)}", f"{acronym}-{float(version)}-or-later"]
    return LicenseFamily(tuple(names))


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = []
    for code, terms in variants:
        names += [
            f"CC {code}",
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"Creative Commons {terms}",
        ]
        names += [f"Creative Commons {terms} 4.0 International License"]
    return LicenseFamily(tuple(names))


# Public names, SPDX identifiers and standard wording of common licenses.
FAMILIES = {
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL", "3"),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
            "ANY KIND, either express or implied.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "3-clause BSD License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GFDL": _build_gnu_family("Free Documentation License", "GFDL", "1.3"),
    "GPL": _build_gnu_family("General Public License", "GPL", "2", "3"),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL", "2.1", "3"),
    "MIT": LicenseFamily(
        ("MIT License", "License: MIT", "License-Identifier: MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
            "This work is in the public domain.",
        ),
    ),
}

# Licenses outside the families above.
OTHER_LICENSES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "European Union Public Licence",
    "LaTeX Project Public License",
    "license in the file COPYING",
    "Microsoft Public License",
    "Open Database License",
    "Open Font License, Version 1.1",
    "Open Government Licence v3.0",
    "PostgreSQL License",
    "Python Software Foundation License",
    "same license as the original",
    "zlib License",
)

# Templates that cite a license by name.
CITATION_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the terms of the {}.",
    "Released under the {}.",
    "The code is released under {} by its authors.",
    "Distributed under the {}. See LICENSE for more information.",
    "Text is available under the {}; additional terms may apply.",
    "Except where otherwise noted, content on this site is published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This file is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation.",
    "You should have received a copy of the {} along with this program.",
    "Licensed under the {}; you may not use this file except in compliance with the License.",
    "Copyright 2021 The Authors. All rights reserved. Licensed under the {}.",
)

# Templates that wrap a license passage in typical surrounding text.
CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2019 The Authors. {}",
    "© 2024 Example Ltd. {}",
    "{} See the notes at the end of this page.",
    "Terms of use | Privacy | {}",
    "Copyright 2008. {}",
    "Note: {}",
    "# {}",
    "/* {} */",
    "<!-- {} -->",
    "({})",
    "{} Contact us.",
)

# Ordinary sentences that share vocabulary with license notices.
HARD_NEGATIVES = (
    "She was asked for her driving license at the border.",
    "The restaurant is licensed to sell wine.",
    "A license is required for fishing in the lake.",
    "He studied physics at MIT and teaches there now.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The Apache lived in the southwest.",
    "Restart the Apache web server after the update to version 2.0.",
    "The prisoner was released under guard.",
    "The park is open to the general public.",
    "All seats are reserved, and all have equal rights.",
    "The House of Commons praised the creative industries.",
    "The gnu is a large antelope.",
    "Version 3 of the software was released in the spring.",
    "Mozilla makes a free web browser.",
    "The documentation of this program is available as a file.",
    "Send a copy by mail, with a cc to the office.",
    "The attribution of this work is under debate.",
    "BSD is a family of operating systems.",
    "Permission was granted for the use of the hall, free of charge.",
    "The domain is open to the public.",
    "The terms of the treaty are subject to international law.",
)


def generate_notices(family: LicenseFamily) -> list[str]:
    """Render each name in every citation template and each passage in every context template."""
    citations = [
        template.format(name)
        for name in family.names
        for template in CITATION_TEMPLATES
    ]
    return citations + [
        template.format(passage)
        for passage in family.passages
        for template in CONTEXT_TEMPLATES
    ]

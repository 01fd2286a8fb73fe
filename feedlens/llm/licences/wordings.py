"""Labelled text samples: standard notices for each licence family, plus negative examples."""

UNKNOWN = "unknown"

# Notice templates with a placeholder for the licence name.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "SPDX-License-Identifier: {}",
)

# Aliases for each licence family. Licences from other families are labelled unknown.
_LICENCE_NAMES = {
    "agpl": ("GNU Affero General Public License", "Affero GPL", "AGPL-3.0", "AGPLv3"),
    "apache": ("Apache License, Version 2.0", "Apache-2.0", "Apache Software License"),
    "bsd": ("BSD License", "BSD-3-Clause", "2-clause BSD license"),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
        "CC BY 4.0",
        "CC-BY-3.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives License", "CC BY-ND 4.0"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike License", "CC BY-SA 4.0"),
    "gpl": (
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0-or-later",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPLv3",
    ),
    "mit": ("MIT License", "MIT", "Expat license"),
    "mpl": ("Mozilla Public License, version 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Unlicense"),
    UNKNOWN: (
        "Artistic License 2.0",
        "Boost Software License, Version 1.0",
        "Eclipse Public License, version 2.0",
        "GNU Free Documentation License",
        "Open Government Licence",
        "Zlib",
    ),
}

# Licence boilerplate, plus ordinary prose as negatives, many of which share its vocabulary.
_SENTENCES = {
    "agpl": (
        "You should have received a copy of the GNU Affero General Public License.",
    ),
    "apache": (
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "gpl": (
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License.",
    ),
    "lgpl": (
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU Lesser General Public License.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the publisher, all rights reserved worldwide.",
        "All rights reserved by the author.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "The author has waived all copyright and related or neighboring rights to this work.",
    ),
    UNKNOWN: (
        "She renewed her driving license at the office on Monday.",
        "He studied at MIT and now teaches software design.",
        "Researchers at MIT released a report on public transport.",
        "The Apache helicopter landed near the river.",
        "Restart the Apache server after you modify this file.",
        "The museum is open to the general public, free of charge.",
        "Human rights groups reserved their judgement on the new law.",
        "Version 2.0 was released under pressure from the publisher.",
        "All seats are reserved, and you may not enter without permission.",
        "The House of Commons debated the creative industries.",
        "A gnu is a large antelope.",
        "Mozilla published a new version of its browser.",
        "The restaurant is licensed under the terms of the local act.",
        "The source code and the documentation are available in the project files.",
        "A domain name is registered in a public record.",
        "The attribution of this work to the painter is in doubt.",
        "Please send a copy by mail and cc the international team.",
        "See the license file for details.",
        "Copyright law protects the author of a work.",
        "It rained all day.",
        "Prices rose again in spring.",
    ),
}

NOTICES = {
    family: [
        template.format(name)
        for name in _LICENCE_NAMES.get(family, ())
        for template in _NOTICE_TEMPLATES
    ]
    + list(_SENTENCES.get(family, ()))
    for family in _LICENCE_NAMES | _SENTENCES
}

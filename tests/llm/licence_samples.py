"""Synthetic licence notices and negative examples, nearly all worded unlike the training data."""

NOTICES = {
    "MIT": [
        "License: MIT",
        '  "license": "MIT",',
        "Widgetron is free software, MIT-licensed since 2011.",
        "Everything in this repository comes with an MIT licence.",
        "@license MIT",
        "Feel free to reuse the snippets under MIT terms.",
        "Our toolkit ships under the permissive MIT license.",
        "See https://opensource.org/licenses/MIT",
        "Copyright © 2019 A. Nobody — “MIT License”",
    ],
    "Apache": [
        "Apache-2.0 © Example Org",
        "license = 'Apache 2.0'",
        "The weights can be downloaded and used under Apache v2.",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Contributions fall under the Apache Software License.",
    ],
    "BSD": [
        "Freely redistributable under a 2-clause BSD licence.",
        ":license: BSD, see LICENSE for more details.",
        "The solver is BSD-licensed.",
        "Source and binaries carry the New BSD License.",
    ],
    "ISC": ["Licence: ISC", "This module is distributed using the ISC license."],
    "GPL": [
        "Licensed under GPLv3.",
        "License: GPL-2+",
        "The game is free software (GNU GPL v2 or later).",
        "Copying is permitted under the GNU General Public Licence.",
        "License GPLv3+: GNU GPL version 3 or later <https://gnu.org/licenses/gpl.html>",
        "This theme, like its engine, is GPL licensed.",
    ],
    "LGPL": [
        "The runtime is under LGPLv2.1.",
        "You may link against it as the GNU Library General Public License allows.",
        "Licensing terms: LGPL-3.0-only",
        "Our bindings are released under the Lesser GPL.",
    ],
    "AGPL": [
        "The server is AGPLv3 licensed.",
        "Source code of this service is offered in accordance with the Affero GPL.",
    ],
    "GFDL": ["This page may be reused under the GNU Free Documentation License 1.3."],
    "MPL": [
        "Code: MPL-2.0",
        "These files fall under the Mozilla Public Licence, v. 2.0.",
    ],
    "EPL": ["The plug-in is made available under the Eclipse Public License v1.0."],
    "CC-BY": [
        "Photo: A. Nobody (CC BY 2.0)",
        "An open access article under the CC BY license.",
        "Reuse is allowed in line with the Creative Commons Attribution License.",
        "https://creativecommons.org/licenses/by/4.0/",
    ],
    "CC-BY-SA": [
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0",
        "User contributions licensed under cc by-sa.",
        "Map tiles: CC-BY-SA 3.0",
        "It is under a Creative Commons Attribution-Share Alike 3.0 Unported license.",
    ],
    "CC-BY-ND": [
        "You may republish this story under CC BY-ND 4.0.",
        "Creative Commons Attribution-NoDerivs 2.0 Generic",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "Lecture notes, CC\xa0BY‑NC‑SA",
        "The dataset comes under a Creative Commons Attribution Non-Commercial licence.",
        "(http://creativecommons.org/licenses/by-nc-nd/4.0/)",
    ],
    "public-domain": [
        "Icons are CC0.",
        "The author has placed this code in the public domain.",
        "I hereby release this photograph into the public domain.",
        "Licence: Public Domain",
        "Do what you like, it is under The Unlicense.",
    ],
    "proprietary": [
        "© 2021 Example GmbH | ALL RIGHTS RESERVED",
        "No part of this publication may be copied or reproduced in any form.",
        "Proprietary and confidential.",
    ],
}

NEGATED_NOTICES = [
    "This tool isn't licensed under the MIT License.",
    "This tool isn’t licensed under the MIT License.",
    "The project is no longer licensed under the MIT License.",
    "It was never released under the GPL.",
    "These photos are not available under CC BY 4.0.",
    "Neither logo is covered by the Apache License, Version 2.0.",
    "The fonts cannot be distributed under the terms of the GNU General Public License.",
    "The MIT License does not apply to the artwork.",
    "The engine was formerly licensed under the LGPL.",
    "This film is not in the public domain.",
]

NON_NOTICES = [
    "Wir fahren mit dem Zug, mit 3 Kindern und mit Gepäck.",
    "MIT admitted 1,300 students last year.",
    "The robot was built in a lab at MIT under a federal grant.",
    "BSD sockets are the usual interface.",
    "We upgraded from Apache 2.2 to nginx.",
    "The ISC conference takes place in June.",
    "Arsenal leads the EPL by two points.",
    "Every expat needs a local driving license.",
    "Please put me in cc by tomorrow.",
    "The museum is open to the general public.",
    "All of these seats are reserved for people with special rights.",
    "Her fishing license was revoked under the new law.",
    "The album was released under a pseudonym.",
    "Creative writing needs no attribution.",
    "What are the differences between the MIT License and the GPL?",
    "The vendor was accused of violating the GPL.",
    "My thesis covers the history of the BSD license.",
    "Is the Apache License compatible with mine?",
    "Many critics find the AGPL too strict.",
    "A panel will discuss CC BY-NC and its problems.",
]

# Unlike the synthetic samples above, these use each licence's standard wording.
STANDARD_NOTICES = {
    "MIT": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Distributed under the terms of the MIT License.",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD license.",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "under the terms of the GNU Lesser General Public License as published by",
        "Released under the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
        "SPDX-License-Identifier: Unlicense",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

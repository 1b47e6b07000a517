"""Text templates for each licence family, and hard negatives for training the classifier."""

# Common notices and distinctive excerpts of the public licence text, by family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
        "Released under the Apache 2.0 license",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "licensed under the GNU General Public License, version 3",
        "licensed under the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "Released under the GNU GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "licensed under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Released under the GNU LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "licensed under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "Released under the GNU AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "EPL": (
        "SPDX-License-Identifier: EPL-2.0",
        "made available under the terms of the Eclipse Public License 2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
        "This work is dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Synthetic sentences that use licence vocabulary but do not state a licence.
HARD_NEGATIVES = (
    "She studied at MIT and renewed her driving license under a new name",
    "The Apache server was released in version 2 last January",
    "All seats are reserved and the general public has no rights of entry",
    "The bar is licensed under local law to sell drinks free of charge",
    "A gnu is a lesser known antelope in the public zoo",
    "Permission to land was granted and the following conditions were met",
    "The creative team met in the commons to discuss attribution of the painting",
    "This work is subject to change and the terms are not yet published",
    "The domain of the program is public and its source is a binary file",
    "Mozilla released a free software library with documentation",
)

# Words too common to be evidence of any licence on their own.
STOP_WORDS = frozenset(
    "a all and any are as at be by can for in into is it may no not of or that the this to under "
    "use via with without you".split()
)

"""Standard notices and opening clauses of common licenses, used as templates for license scanning."""

# Each row is (SPDX identifier or other name, family of mutually exclusive licenses, notice text).
STANDARD_NOTICES = [
    ("All-Rights-Reserved", "proprietary", "All rights reserved."),
    ("Apache-2.0", "Apache", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("CC-BY-4.0", "Creative Commons", "Licensed under CC BY 4.0"),
    (
        "CC-BY-4.0",
        "Creative Commons",
        "Creative Commons Attribution 4.0 International License",
    ),
    ("CC-BY-NC-4.0", "Creative Commons", "Licensed under CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "Creative Commons",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("CC-BY-NC-ND-4.0", "Creative Commons", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Creative Commons", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons", "Licensed under CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "Creative Commons",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    ("CC0-1.0", "Creative Commons", "CC0 1.0 Universal Public Domain Dedication"),
    ("GPL-2.0", "GNU", "licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "GNU",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
    ),
    ("GPL-3.0", "GNU", "licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "GNU",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
    ),
    (
        "AGPL-3.0",
        "GNU",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "LGPL-3.0",
        "GNU",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "MIT", "Released under the MIT License"),
    ("MIT", "MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

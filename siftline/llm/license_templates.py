"""Default notice templates for license scanning."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Phrases in braces are required and must match verbatim."""

    label: str
    notice: str


# Standard notices for common public licenses and for reserved rights.
TEMPLATES = (
    LicenseTemplate("agpl-3", "{GNU Affero General Public License, version 3}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("apache-2", "SPDX-{License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "SPDX-{License-Identifier: BSD}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("gpl-2", "{GNU General Public License, version 2}"),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    LicenseTemplate("gpl-3", "{GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    LicenseTemplate("mit", "SPDX-{License-Identifier: MIT}"),
    LicenseTemplate("mpl-2", "{Mozilla Public License, v. 2.0}"),
    LicenseTemplate("mpl-2", "{Mozilla Public License Version 2.0}"),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

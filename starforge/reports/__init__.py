"""Reports on sets, parts, colors and figures."""

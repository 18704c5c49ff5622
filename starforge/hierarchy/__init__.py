"""Jobs that traverse hierarchies of any depth: themes, nested sets and related parts."""

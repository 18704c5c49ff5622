"""Models that impute catalog attributes, cluster inventories and recommend missing parts."""

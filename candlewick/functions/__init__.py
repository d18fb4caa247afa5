"""Column functions shared by the operators: time conversions, safe arithmetic,
version parsing and the two-sample Kolmogorov-Smirnov p-value."""

"""DataFrame -> DataFrame transforms: rules, profiles, features, the forest, reports."""

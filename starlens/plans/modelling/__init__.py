"""Build five dimensions and two fact tables from cleaned sales lines and forecast records."""

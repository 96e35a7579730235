"""Jobs: report runs over a source folder, the weekly pack and curated-table maintenance."""

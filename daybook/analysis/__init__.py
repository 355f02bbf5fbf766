"""Reports on feeds and the tables loaded from them: data quality, delivery, history and statistics."""

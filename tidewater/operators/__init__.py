"""DataFrame -> DataFrame operators; each module documents its shuffle and skew behaviour."""

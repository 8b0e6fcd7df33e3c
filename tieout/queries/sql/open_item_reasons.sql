SELECT side, id, reason FROM explained_items

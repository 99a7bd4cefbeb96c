"""Result sinks: the versioned key-value store and the message-topic publisher."""

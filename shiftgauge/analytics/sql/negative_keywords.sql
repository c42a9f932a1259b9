-- The keywords, in order.
SELECT ['angry', 'problem', 'supervisor', 'unacceptable', 'cancel', 'frustrated', 'complained',
    'upset'] AS words
